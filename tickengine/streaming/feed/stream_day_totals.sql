SELECT symbol, trade_date, count(*) AS message_count,
       coalesce(sum(size) FILTER (type <> 'heartbeat'), 0)::BIGINT AS traded_size,
       max(record_id) AS last_record_id
FROM tick_messages LEFT JOIN topic_ticks USING (record_id)
GROUP BY ALL
