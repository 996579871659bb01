WITH histories AS (
    SELECT *, list(price) OVER (PARTITION BY symbol, trade_date ORDER BY start_time) AS prices
    FROM traded_bars
)
SELECT symbol, start_time, len(prices) AS bar_no, price,
       list_reduce(prices, lambda ema, next: 2 / 6 * next + (1 - 2 / 6) * ema) AS ema_5,
       list_reduce(prices, lambda ema, next: 2 / 11 * next + (1 - 2 / 11) * ema) AS ema_10,
       list_reduce(prices, lambda ema, next: 2 / 16 * next + (1 - 2 / 16) * ema) AS ema_15
FROM histories
