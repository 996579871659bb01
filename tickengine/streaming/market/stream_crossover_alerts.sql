WITH ends AS (
    SELECT symbol, end_time,
           arg_max(sma_value, record_id) FILTER (ma_type = '5_MA_data') AS sma_5,
           arg_max(sma_value, record_id) FILTER (ma_type = '15_MA_data') AS sma_15
    FROM topic_averages
    WHERE sma_value > 0 AND msg_time <= end_time + INTERVAL 30 SECOND
    GROUP BY ALL
)
SELECT symbol, end_time, if(sma_5 > sma_15, 'up', 'down') AS direction, sma_5, sma_15
FROM ends
WHERE sma_5 <> sma_15
QUALIFY direction <> lag(direction) OVER (
    PARTITION BY symbol, (end_time + INTERVAL 8 HOUR)::DATE ORDER BY end_time
)
