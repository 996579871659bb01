WITH paired AS (
    SELECT symbol, log_return,
           avg(log_return) OVER (
               PARTITION BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS others
    FROM slot_returns
)
SELECT symbol, count(*) AS slot_count,
       CASE WHEN stddev_pop(others) < 1e-9 THEN NULL
            WHEN abs(regr_slope(log_return, others)) < 1e-9 THEN 0
            ELSE regr_slope(log_return, others) END AS beta
FROM paired
WHERE others IS NOT NULL
GROUP BY symbol
HAVING slot_count >= 10
