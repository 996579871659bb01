WITH candidates AS (
    SELECT *, average_id AS id, false AS is_message FROM average_rows
    UNION ALL BY NAME
    SELECT *, record_id AS id, true AS is_message FROM topic_averages
)
SELECT symbol, ma_type, start_time, trade_date,
       CASE WHEN bool_and(is_message) OVER rivals THEN 'inserted'
            WHEN is_message THEN 'updated'
            ELSE 'kept' END AS action,
       emitted_at, coalesce(real_data_count, 0) + coalesce(filled_data_count, 0) AS bar_count,
       sum_of_vwap, count_of_vwap
FROM candidates
WHERE symbol IS NOT NULL AND ma_type IS NOT NULL AND start_time IS NOT NULL
WINDOW rivals AS (PARTITION BY symbol, ma_type, start_time)
QUALIFY row_number() OVER (
    rivals ORDER BY bar_count DESC, emitted_at DESC NULLS LAST, is_message DESC, id DESC
) = 1
