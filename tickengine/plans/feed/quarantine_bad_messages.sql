WITH found AS (
    SELECT topic, record_id,
           count(as_text) FILTER (name = 'symbol') AS symbols,
           count(*) FILTER (name = if(topic = 'ticks', 'time', 'start') AND kind <> 'NULL') AS times,
           count(if(topic = 'ticks', as_epoch, as_instant))
               FILTER (name = if(topic = 'ticks', 'time', 'start')) AS sound_times
    FROM fields
    GROUP BY ALL
)
SELECT topic, record_id, msg_time,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN coalesce(symbols, 0) = 0 THEN 'no_symbol'
            WHEN times = 0 THEN 'no_time'
            WHEN sound_times = 0 THEN 'bad_time' END AS reason,
       msg_value AS raw_value
FROM messages LEFT JOIN found USING (topic, record_id)
WHERE reason IS NOT NULL
