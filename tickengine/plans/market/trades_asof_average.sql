WITH averages AS (
    SELECT * FROM topic_averages WHERE ma_type = '5_MA_data' AND end_time IS NOT NULL AND sma_value > 0
)
SELECT tick_id, trades.symbol, tick_time, price,
       record_id AS average_record_id, end_time AS average_end, sma_value, price / sma_value AS price_ratio
FROM trades
LEFT JOIN averages
  ON averages.symbol = trades.symbol AND msg_time BETWEEN tick_time - INTERVAL 60 SECOND AND tick_time
QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY end_time DESC, record_id DESC) = 1
