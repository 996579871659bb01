WITH bars AS (
    SELECT * FROM keyed_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY bar_id DESC) = 1
)
SELECT symbol, trade_date, count(*) AS point_count,
       min(start_time) AS first_start,
       max(start_time) AS last_start,
       list(strftime(start_time + INTERVAL 8 HOUR, '%H:%M:%S') ORDER BY start_time) AS time_labels,
       list(coalesce(vwap_price_per_sec, 0) ORDER BY start_time) AS prices,
       list(coalesce(size_per_sec, 0) ORDER BY start_time) AS sizes
FROM bars
GROUP BY ALL
