WITH judged AS (
    SELECT *, 'MA_table_' || strftime(trade_date, '%Y_%m_%d') AS table_name,
           [real_data_count, filled_data_count, count_of_vwap, window_data_count] AS counts,
           CASE WHEN length(symbol) > 10 OR length(type) > 50 OR length(ma_type) > 50 THEN 'too_long'
                WHEN list_max(counts) > 2147483647 OR list_min(counts) < -2147483648 THEN 'too_large'
           END AS reject_reason
    FROM topic_averages
    WHERE start_time IS NOT NULL
),
accepted AS (
    SELECT record_id, row_number() OVER (PARTITION BY table_name ORDER BY record_id) AS row_id, symbol,
           strftime(start_time + INTERVAL '8 hours 0.5 seconds', '%Y-%m-%d %H:%M:%S') AS start_local,
           strftime(emitted_at + INTERVAL '8 hours 0.5 seconds', '%Y-%m-%d %H:%M:%S') AS emitted_local,
           ma_type, sma_value::FLOAT AS sma_value, window_data_count::INTEGER AS window_data_count
    FROM judged
    WHERE reject_reason IS NULL
)
SELECT record_id, table_name, reject_reason, accepted.* EXCLUDE (record_id)
FROM judged LEFT JOIN accepted USING (record_id)
