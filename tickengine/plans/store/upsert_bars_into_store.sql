WITH candidates AS (
    SELECT *, bar_id AS id, false AS is_message FROM keyed_bars
    UNION ALL BY NAME
    SELECT *, record_id AS id, true AS is_message FROM topic_bars WHERE start_time IS NOT NULL
)
SELECT symbol, start_time, trade_date,
       CASE WHEN bool_and(is_message) OVER rivals THEN 'inserted'
            WHEN is_message THEN 'updated'
            ELSE 'kept' END AS action,
       emitted_at, real_data_count, filled_data_count, real_or_filled, vwap_price_per_sec,
       size_per_sec, volume_till_now, yesterday_price, price_change_percentage
FROM candidates
WINDOW rivals AS (PARTITION BY symbol, start_time)
QUALIFY row_number() OVER (rivals ORDER BY emitted_at DESC NULLS LAST, is_message DESC, id DESC) = 1
