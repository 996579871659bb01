WITH members AS (
    SELECT symbol, window_type AS ma_type, start_time - back AS window_start, span, real_or_filled,
           start_time AS bar_start, if(size_per_sec <> 0, vwap_price_per_sec, NULL) AS price
    FROM keyed_bars, window_offsets
)
SELECT symbol, ma_type, window_start AS start_time, window_start + span AS end_time,
       min(bar_start) AS first_in_window,
       max(bar_start) AS last_in_window,
       round(coalesce(avg(price), 0)::DECIMAL(38, 8), 2)::DOUBLE AS sma_value,
       coalesce(sum(price), 0) AS sum_of_vwap,
       count(price) AS count_of_vwap,
       count(*) AS window_data_count,
       count(*) FILTER (real_or_filled = 'real') AS real_data_count,
       count(*) FILTER (real_or_filled <> 'real') AS filled_data_count
FROM members
GROUP BY symbol, ma_type, window_start, span
