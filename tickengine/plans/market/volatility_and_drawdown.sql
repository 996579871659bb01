WITH moves AS (
    SELECT symbol, trade_date, start_time,
           ln(price / lag(price) OVER so_far) AS log_return,
           max(price) OVER so_far AS peak,
           1 - price / peak AS drawdown
    FROM traded_bars
    WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY start_time)
),
days AS (
    SELECT symbol, trade_date, count(*) AS bar_count, max(drawdown) AS deepest,
           sqrt(coalesce(sum(log_return * log_return), 0)) AS realized
    FROM moves
    GROUP BY ALL
)
SELECT symbol, trade_date, bar_count,
       if(realized < 1e-8, 0, realized) AS volatility,
       if(deepest < 1e-8, 0, deepest) AS max_drawdown,
       min(start_time) AS trough_time,
       arg_min(peak, start_time) AS peak_price
FROM days JOIN moves USING (symbol, trade_date)
WHERE deepest - drawdown <= 1e-9
GROUP BY ALL
