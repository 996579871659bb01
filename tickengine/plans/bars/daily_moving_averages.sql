WITH closes AS (
    SELECT * FROM reference_prices
    WHERE yesterday_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY price_id DESC) = 1
),
histories AS (
    SELECT *, list(yesterday_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prices FROM closes
)
SELECT symbol, trade_date, yesterday_price,
       if(len(prices) >= 5, round(list_avg(prices[-5:])::DECIMAL(38, 8), 2)::DOUBLE, NULL) AS sma_5,
       if(len(prices) >= 10, round(list_avg(prices[-10:])::DECIMAL(38, 8), 2)::DOUBLE, NULL) AS sma_10,
       if(len(prices) >= 15, round(list_avg(prices[-15:])::DECIMAL(38, 8), 2)::DOUBLE, NULL) AS sma_15,
       CASE WHEN sma_15 IS NULL THEN NULL
            WHEN sma_5 > sma_10 AND sma_10 > sma_15 THEN 'up'
            WHEN sma_5 < sma_10 AND sma_10 < sma_15 THEN 'down'
            ELSE 'mixed' END AS trend
FROM histories
