SELECT bar.record_id AS bar_record_id, average.record_id AS average_record_id, bar.symbol, bar.end_time,
       bar.vwap_price_per_sec, average.sma_value,
       epoch_us(average.msg_time) - epoch_us(bar.msg_time) AS wait_us
FROM topic_bars AS bar
LEFT JOIN topic_averages AS average
  ON average.ma_type = '5_MA_data' AND average.symbol = bar.symbol AND average.end_time = bar.end_time
 AND average.msg_time BETWEEN bar.msg_time - INTERVAL 30 SECOND AND bar.msg_time + INTERVAL 30 SECOND
WHERE bar.end_time IS NOT NULL
