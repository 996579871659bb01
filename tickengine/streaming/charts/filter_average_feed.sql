SELECT record_id, symbol, start_time, end_time, sma_value, count_of_vwap
FROM topic_averages
WHERE ma_type = '5_MA_data' AND symbol IN (SELECT symbol FROM subscriptions WHERE msg_partition = 0)
