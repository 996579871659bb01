WITH checked AS (
    SELECT bar_id, symbol, start_time,
           symbol IS NULL OR start_time IS NULL OR end_time IS NULL OR real_data_count IS NULL
               OR real_or_filled IS NULL OR vwap_price_per_sec IS NULL OR size_per_sec IS NULL
               AS missing_value,
           end_time <> start_time + INTERVAL 1 SECOND AS bad_span,
           start_time IS NOT NULL AND end_time IS NOT NULL
               AND NOT (last_data_time >= start_time AND last_data_time < end_time) AS tick_outside,
           CASE WHEN real_data_count > 0 THEN real_or_filled <> 'real'
                WHEN real_data_count <= 0 THEN real_or_filled <> 'filled' END AS bad_flag,
           size_per_sec < 0 AS bad_size,
           size_per_sec > 0 AND NOT vwap_price_per_sec > 0 AS bad_price,
           vwap_price_per_sec IS NOT NULL AND abs(price_change_percentage - if(
               yesterday_price = 0, 0, 100 * (vwap_price_per_sec - yesterday_price) / yesterday_price
           )) > 0.006 AS bad_change,
           symbol IS NOT NULL AND start_time IS NOT NULL
               AND bar_id < max(bar_id) OVER (PARTITION BY symbol, start_time) AS repeated_key
    FROM bar_rows
)
SELECT bar_id, rule, symbol, start_time
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (bar_id, symbol, start_time)) INTO NAME rule VALUE is_broken)
WHERE is_broken
