SELECT record_id, symbol, tick_time, serial, price, size
FROM topic_ticks
WHERE type <> 'heartbeat' AND msg_time <= tick_time + INTERVAL 30 SECOND
QUALIFY serial IS NULL OR record_id = min(record_id) OVER (PARTITION BY symbol, tick_time, serial)
