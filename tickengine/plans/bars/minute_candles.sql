WITH candles AS (
    SELECT symbol, date_trunc('minute', tick_time) AS minute_start,
           first(price ORDER BY tick_time, tick_id) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           last(price ORDER BY tick_time, tick_id) AS close_price,
           sum(price * size) / sum(size) AS vwap,
           sum(size)::BIGINT AS traded_size,
           count(*) AS trade_count
    FROM trades
    GROUP BY ALL
)
SELECT *,
       round((avg(vwap) OVER (history RANGE INTERVAL 4 MINUTE PRECEDING))::DECIMAL(38, 8), 2)::DOUBLE AS sma_5,
       round((avg(vwap) OVER (history RANGE INTERVAL 9 MINUTE PRECEDING))::DECIMAL(38, 8), 2)::DOUBLE AS sma_10,
       round((avg(vwap) OVER (history RANGE INTERVAL 14 MINUTE PRECEDING))::DECIMAL(38, 8), 2)::DOUBLE AS sma_15
FROM candles
WINDOW history AS (PARTITION BY symbol ORDER BY minute_start)
