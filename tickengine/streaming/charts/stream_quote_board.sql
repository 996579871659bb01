WITH heartbeats AS (
    SELECT symbol, max(tick_time) AS last_heartbeat FROM usable_ticks WHERE type = 'heartbeat' GROUP BY symbol
)
SELECT symbol, trade_date, tick_time AS last_time, price AS last_price, size AS last_size, bid, ask,
       max(price) OVER symbol_day AS day_high,
       min(price) OVER symbol_day AS day_low,
       (sum(size) OVER symbol_day)::BIGINT AS day_size,
       last_heartbeat
FROM trades LEFT JOIN heartbeats USING (symbol)
WINDOW symbol_day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tick_time DESC, tick_id DESC) = 1
