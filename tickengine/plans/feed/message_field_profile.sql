WITH objects AS (
    SELECT topic, record_id, msg_time, count(*) OVER (PARTITION BY topic) AS object_count
    FROM messages
    WHERE body IS NOT NULL
)
SELECT topic, name AS field_name,
       CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'text'
            ELSE lower(kind) END AS value_kind,
       count(*) AS message_count,
       count(*) / max(object_count) AS share,
       min(msg_time) AS first_seen,
       max(msg_time) AS last_seen
FROM objects JOIN fields USING (topic, record_id)
GROUP BY ALL
