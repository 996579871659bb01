SELECT record_id, trade_date, 'MA_table_' || strftime(trade_date, '%Y_%m_%d') AS table_name,
       symbol, type, ma_type, start_time, end_time, emitted_at, first_in_window, last_in_window,
       real_data_count, filled_data_count, sma_value, sum_of_vwap, count_of_vwap, window_data_count
FROM topic_averages
WHERE start_time IS NOT NULL
