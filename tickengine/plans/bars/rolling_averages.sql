WITH bars AS (
    SELECT *, if(size_per_sec <> 0, vwap_price_per_sec, NULL) AS price
    FROM keyed_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY bar_id DESC) = 1
)
SELECT symbol, start_time, vwap_price_per_sec,
       round(coalesce(avg(price) OVER last_5, 0)::DECIMAL(38, 8), 2)::DOUBLE AS sma_5,
       round(coalesce(avg(price) OVER last_10, 0)::DECIMAL(38, 8), 2)::DOUBLE AS sma_10,
       round(coalesce(avg(price) OVER last_15, 0)::DECIMAL(38, 8), 2)::DOUBLE AS sma_15,
       count(price) OVER last_5 AS count_5,
       count(price) OVER last_10 AS count_10,
       count(price) OVER last_15 AS count_15
FROM bars
WINDOW last_5 AS (PARTITION BY symbol ORDER BY start_time RANGE INTERVAL 4 SECOND PRECEDING),
       last_10 AS (PARTITION BY symbol ORDER BY start_time RANGE INTERVAL 9 SECOND PRECEDING),
       last_15 AS (PARTITION BY symbol ORDER BY start_time RANGE INTERVAL 14 SECOND PRECEDING)
