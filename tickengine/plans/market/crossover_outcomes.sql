WITH averaged AS (
    SELECT symbol, trade_date, start_time, price,
           round((avg(price) OVER (history RANGE INTERVAL 4 SECOND PRECEDING))::DECIMAL(38, 8), 2) AS fast,
           round((avg(price) OVER (history RANGE INTERVAL 14 SECOND PRECEDING))::DECIMAL(38, 8), 2) AS slow,
           last_value(price) OVER (
               history RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 30 SECOND FOLLOWING
           ) AS later_price
    FROM traded_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY start_time)
)
SELECT symbol, start_time, if(fast > slow, 'up', 'down') AS direction, price,
       fast::DOUBLE AS sma_5, slow::DOUBLE AS sma_15, later_price, later_price / price AS price_ratio
FROM averaged
WHERE fast <> slow
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol, trade_date ORDER BY start_time)
