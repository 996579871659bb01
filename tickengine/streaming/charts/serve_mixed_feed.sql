SELECT topic, record_id, msg_time, symbol, type, ma_type, start_time,
       if(type = 'per_sec_data', vwap_price_per_sec, sma_value) AS price, body AS payload
FROM published
WHERE type IN ('per_sec_data', 'MA_data')
