WITH closes AS (
    SELECT symbol, trade_date, arg_max(yesterday_price, price_id) AS previous_close
    FROM reference_prices
    WHERE yesterday_price > 0
    GROUP BY ALL
),
changes AS (
    SELECT *, round((100 * (price - previous_close) / previous_close)::DECIMAL(38, 8), 2)::DOUBLE AS change
    FROM topic_ticks JOIN closes USING (symbol, trade_date)
    WHERE type <> 'heartbeat' AND price > 0 AND size > 0
)
SELECT symbol, trade_date, if(change > 0, 'up', 'down') AS direction, record_id, tick_time, price,
       previous_close AS yesterday_price, change AS price_change_percentage
FROM changes
WHERE abs(change) >= 3
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, direction ORDER BY record_id) = 1
