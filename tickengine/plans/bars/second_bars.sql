WITH seconds AS (
    SELECT symbol, date_trunc('second', tick_time) AS start_time,
           max(tick_time) AS last_data_time,
           count(*) FILTER (type <> 'heartbeat') AS real_data_count,
           count(*) FILTER (type = 'heartbeat') AS filled_data_count,
           coalesce(sum(size) FILTER (type <> 'heartbeat'), 0)::BIGINT AS size_per_sec,
           coalesce(sum(price * size) FILTER (type <> 'heartbeat') / nullif(size_per_sec, 0), 0)
               AS vwap_price_per_sec,
           coalesce(last(volume ORDER BY tick_time, tick_id) FILTER (type <> 'heartbeat'), 0)::BIGINT
               AS volume_till_now,
           last(yesterday_price ORDER BY tick_time, tick_id) FILTER (yesterday_price IS NOT NULL)
               AS yesterday_price
    FROM usable_ticks
    GROUP BY symbol, start_time
)
SELECT symbol, start_time, start_time + INTERVAL 1 SECOND AS end_time, last_data_time,
       real_data_count, filled_data_count, if(real_data_count > 0, 'real', 'filled') AS real_or_filled,
       vwap_price_per_sec, size_per_sec, volume_till_now, yesterday_price,
       round(coalesce(100 * (vwap_price_per_sec - yesterday_price) / nullif(yesterday_price, 0), 0)
           ::DECIMAL(38, 8), 2)::DOUBLE AS price_change_percentage
FROM seconds
