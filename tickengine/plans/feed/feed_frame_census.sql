SELECT date_trunc('minute', received_at) AS minute_start,
       coalesce(frames.event, '(none)') AS event,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN frames.event IS DISTINCT FROM 'data' THEN 'control'
            WHEN data IS NULL THEN 'no_data'
            WHEN symbol IS NULL OR tick_time IS NULL THEN 'bad_trade'
            WHEN msg_partition IS NULL THEN 'unsubscribed'
            ELSE 'accepted' END AS outcome,
       count(*) AS frame_count,
       sum(strlen(payload))::BIGINT AS byte_count,
       max(strlen(payload)) AS max_bytes
FROM frames
LEFT JOIN tick_fields ON topic = 'frames' AND record_id = frame_id
LEFT JOIN subscriptions USING (symbol)
GROUP BY 1, 2, 3
