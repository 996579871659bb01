WITH computed AS (
    SELECT series, (end_time + INTERVAL 8 HOUR)::DATE AS trade_date,
           epoch_us(emitted_at) - epoch_us(end_time) AS delay
    FROM (
        SELECT 'per_sec_data' AS series, end_time, emitted_at FROM bar_rows
        UNION ALL SELECT ma_type, end_time, emitted_at FROM average_rows
    )
    WHERE series IS NOT NULL AND delay IS NOT NULL
)
SELECT series, trade_date, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 30000000) AS over_30s_count,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_us,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_us,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_us,
       max(delay) AS max_us
FROM computed
GROUP BY series, trade_date
