SELECT record_id, trade_date, 'sec_table_' || strftime(trade_date, '%Y_%m_%d') AS table_name,
       symbol, type, start_time, end_time, emitted_at, last_data_time, real_data_count, filled_data_count,
       real_or_filled, vwap_price_per_sec, size_per_sec, volume_till_now, yesterday_price,
       price_change_percentage
FROM topic_bars
WHERE start_time IS NOT NULL
