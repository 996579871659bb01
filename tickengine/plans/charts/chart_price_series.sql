WITH bars AS (
    SELECT * FROM topic_bars
    WHERE type = 'per_sec_data' AND start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
averages AS (
    SELECT * FROM topic_averages
    WHERE type = 'MA_data' AND ma_type = '5_MA_data'
    QUALIFY row_number() OVER (PARTITION BY symbol, end_time ORDER BY record_id DESC) = 1
)
SELECT bars.symbol, bars.start_time,
       row_number() OVER (PARTITION BY bars.symbol ORDER BY bars.start_time) AS point_no,
       strftime(bars.start_time + INTERVAL 8 HOUR, '%H:%M:%S') AS time_label,
       bars.vwap_price_per_sec AS price, averages.sma_value AS sma_5, bars.size_per_sec AS volume
FROM bars
LEFT JOIN averages
  ON averages.symbol = bars.symbol AND averages.end_time = bars.start_time + INTERVAL 1 SECOND
