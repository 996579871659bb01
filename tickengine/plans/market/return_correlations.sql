WITH chosen AS (
    SELECT * FROM slot_returns
    WHERE symbol IN (
        SELECT symbol FROM traded_bars GROUP BY symbol ORDER BY sum(size_per_sec) DESC, symbol LIMIT 20
    )
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS slot_count,
       CASE WHEN least(stddev_pop(a.log_return), stddev_pop(b.log_return)) < 1e-9 THEN NULL
            WHEN abs(corr(a.log_return, b.log_return)) < 1e-9 THEN 0
            ELSE corr(a.log_return, b.log_return) END AS correlation
FROM chosen AS a JOIN chosen AS b ON a.slot = b.slot AND a.symbol < b.symbol
GROUP BY 1, 2
HAVING slot_count >= 10
