WITH kept AS (SELECT * FROM usable_ticks WHERE received_at <= tick_time + INTERVAL 30 SECOND)
SELECT symbol, start_time, start_time + INTERVAL 1 SECOND AS end_time,
       count(*) FILTER (type <> 'heartbeat') AS real_data_count,
       count(*) FILTER (type = 'heartbeat') AS filled_data_count,
       coalesce(sum(size) FILTER (type <> 'heartbeat'), 0)::BIGINT AS size_per_sec,
       coalesce(sum(price * size) FILTER (type <> 'heartbeat') / nullif(size_per_sec, 0), 0)
           AS vwap_price_per_sec,
       if(real_data_count > 0, 'real', 'filled') AS real_or_filled
FROM (SELECT *, date_trunc('second', tick_time) AS start_time FROM kept)
WHERE start_time + INTERVAL 31 SECOND <= (SELECT max(tick_time) FROM kept)
GROUP BY symbol, start_time
