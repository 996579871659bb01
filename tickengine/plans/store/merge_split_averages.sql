WITH pieces AS (
    SELECT * EXCLUDE (average_id, emitted_at), max(emitted_at) AS last_emitted, count(*) AS replays,
           sum_of_vwap IS NOT NULL AND count_of_vwap IS NOT NULL AS has_both
    FROM average_rows
    WHERE symbol IS NOT NULL AND ma_type IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
),
windows AS (
    SELECT symbol, ma_type, start_time, max(end_time) AS end_time, max(last_emitted) AS emitted_at,
           sum(replays)::BIGINT AS row_count, count(*) AS piece_count,
           coalesce(sum(real_data_count), 0)::BIGINT AS real_data_count,
           coalesce(sum(filled_data_count), 0)::BIGINT AS filled_data_count,
           coalesce(sum(sum_of_vwap) FILTER (has_both), 0) AS sum_of_vwap,
           coalesce(sum(count_of_vwap) FILTER (has_both), 0)::BIGINT AS count_of_vwap
    FROM pieces
    GROUP BY symbol, ma_type, start_time
)
SELECT *, round(coalesce(sum_of_vwap / nullif(count_of_vwap, 0), 0)::DECIMAL(38, 8), 2)::DOUBLE AS sma_value
FROM windows
