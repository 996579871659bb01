WITH judged AS (
    SELECT symbol, start_time, price, size_per_sec,
           count(*) OVER history AS history_count,
           avg(price) OVER history AS history_mean,
           (sum(size_per_sec) OVER history)::BIGINT AS history_size,
           3 * stddev_pop(price) OVER history + 0.000001 AS band
    FROM traded_bars
    WINDOW history AS (
        PARTITION BY symbol ORDER BY start_time
        RANGE BETWEEN INTERVAL 15 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
SELECT * EXCLUDE (band),
       CASE WHEN price - history_mean > band THEN 'above'
            WHEN history_mean - price > band THEN 'below'
            ELSE 'none' END AS price_break,
       size_per_sec > history_size AS size_spike
FROM judged
WHERE history_count >= 5 AND (price_break <> 'none' OR size_spike)
