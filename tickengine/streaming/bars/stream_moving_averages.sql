WITH members AS (
    SELECT symbol, window_type, date_trunc('second', start_time) - back AS window_start, span,
           real_or_filled, if(size_per_sec <> 0, vwap_price_per_sec, NULL) AS price
    FROM topic_bars, window_offsets
    WHERE msg_time <= start_time + INTERVAL 30 SECOND
)
SELECT symbol, window_type AS ma_type, window_start AS start_time, window_start + span AS end_time,
       'MA_data' AS type,
       round(coalesce(avg(price), 0)::DECIMAL(38, 8), 2)::DOUBLE AS sma_value,
       coalesce(sum(price), 0) AS sum_of_vwap,
       count(price) AS count_of_vwap,
       count(*) AS window_data_count,
       count(*) FILTER (real_or_filled = 'real') AS real_data_count,
       count(*) FILTER (real_or_filled <> 'real') AS filled_data_count
FROM members
GROUP BY symbol, window_type, window_start, span
