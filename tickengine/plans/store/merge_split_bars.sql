WITH pieces AS (
    SELECT * EXCLUDE (bar_id, emitted_at), max(bar_id) AS last_id, count(*) AS replays
    FROM keyed_bars
    GROUP BY ALL
)
SELECT symbol, start_time, sum(replays)::BIGINT AS row_count, count(*) AS piece_count,
       coalesce(sum(real_data_count), 0)::BIGINT AS real_data_count,
       coalesce(sum(filled_data_count), 0)::BIGINT AS filled_data_count,
       coalesce(sum(size_per_sec), 0)::BIGINT AS size_per_sec,
       coalesce(sum(vwap_price_per_sec * size_per_sec) / nullif(sum(size_per_sec), 0), 0) AS vwap_price_per_sec,
       max(volume_till_now) AS volume_till_now,
       max(last_data_time) AS last_data_time,
       last(yesterday_price ORDER BY last_id) FILTER (yesterday_price IS NOT NULL) AS yesterday_price,
       if(sum(real_data_count) > 0, 'real', 'filled') AS real_or_filled
FROM pieces
GROUP BY symbol, start_time
