WITH stored AS (
    SELECT symbol, ma_type, start_time AS window_start, sum_of_vwap / count_of_vwap AS stored_value
    FROM average_rows
    WHERE symbol IS NOT NULL AND start_time IS NOT NULL AND sum_of_vwap IS NOT NULL AND count_of_vwap > 0
      AND ma_type IN (SELECT window_type FROM window_offsets)
    QUALIFY row_number() OVER (PARTITION BY symbol, ma_type, start_time ORDER BY average_id DESC) = 1
),
recomputed AS (
    SELECT symbol, window_type AS ma_type, start_time - back AS window_start,
           avg(vwap_price_per_sec) AS true_value
    FROM keyed_bars, window_offsets
    WHERE vwap_price_per_sec IS NOT NULL AND size_per_sec <> 0
    GROUP BY ALL
)
SELECT symbol, ma_type, (window_start + INTERVAL 8 HOUR)::DATE AS trade_date,
       count(gap) AS both_count,
       count(*) FILTER (true_value IS NULL) AS published_only,
       count(*) FILTER (stored_value IS NULL) AS recomputed_only,
       count(*) FILTER (gap > 0.005001) AS differing_count,
       if(max(gap) < 0.000001, 0, max(gap)) AS max_gap
FROM (
    SELECT *, abs(stored_value - true_value) AS gap
    FROM stored FULL JOIN recomputed USING (symbol, ma_type, window_start)
)
GROUP BY 1, 2, 3
HAVING count(stored_value) > 0
