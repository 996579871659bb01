WITH horizons AS (SELECT DISTINCT window_type AS ma_type, span FROM window_offsets),
checked AS (
    SELECT average_id, symbol, ma_type, start_time,
           symbol IS NULL OR ma_type IS NULL OR start_time IS NULL OR end_time IS NULL
               OR sum_of_vwap IS NULL OR count_of_vwap IS NULL AS missing_value,
           ma_type IS NOT NULL AND span IS NULL AS unknown_horizon,
           end_time <> start_time + span AS bad_span,
           first_in_window < start_time OR last_in_window >= end_time
               OR first_in_window > last_in_window AS bar_outside,
           real_data_count < 0 OR filled_data_count < 0 OR count_of_vwap < 0
               OR count_of_vwap > data_count OR real_data_count + filled_data_count > data_count
               AS bad_count,
           abs(sma_5 - if(count_of_vwap = 0, 0, sum_of_vwap / count_of_vwap)) > 0.006 AS bad_value,
           symbol IS NOT NULL AND ma_type IS NOT NULL AND start_time IS NOT NULL
               AND average_id < max(average_id) OVER (PARTITION BY symbol, ma_type, start_time)
               AS repeated_key
    FROM average_rows LEFT JOIN horizons USING (ma_type)
)
SELECT average_id, rule, symbol, ma_type, start_time
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (average_id, symbol, ma_type, start_time))
    INTO NAME rule VALUE is_broken
)
WHERE is_broken
