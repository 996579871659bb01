WITH bars AS (
    SELECT symbol, date_trunc('second', tick_time) AS bar_start,
           count(*) FILTER (type <> 'heartbeat') > 0 AS is_real,
           coalesce(sum(price * size) FILTER (type <> 'heartbeat'), 0)
               / nullif(sum(size) FILTER (type <> 'heartbeat'), 0) AS price
    FROM topic_ticks
    WHERE msg_time <= tick_time + INTERVAL 30 SECOND
    GROUP BY symbol, bar_start
)
SELECT symbol, window_type AS ma_type, bar_start - back AS start_time, bar_start - back + span AS end_time,
       round(coalesce(avg(price), 0)::DECIMAL(38, 8), 2)::DOUBLE AS sma_value,
       count(price) AS count_of_vwap,
       count(*) AS window_data_count,
       count(*) FILTER (is_real) AS real_data_count,
       count(*) FILTER (NOT is_real) AS filled_data_count
FROM bars, window_offsets
GROUP BY 1, 2, 3, 4
