WITH routed AS (
    SELECT messages.msg_partition, date_trunc('minute', msg_time) AS minute_start, symbol, msg_value,
           subscriptions.msg_partition AS route,
           count(symbol) OVER (PARTITION BY messages.msg_partition, minute_start, symbol) AS symbol_count
    FROM messages
    LEFT JOIN tick_fields USING (topic, record_id)
    LEFT JOIN subscriptions USING (symbol)
    WHERE topic = 'ticks'
)
SELECT msg_partition, minute_start, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS byte_count,
       count(*) FILTER (route <> msg_partition) AS misrouted_count,
       count(*) FILTER (route IS NULL) AS unknown_count,
       first(symbol ORDER BY symbol_count DESC, symbol) AS top_symbol,
       max(symbol_count) AS top_count
FROM routed
GROUP BY ALL
