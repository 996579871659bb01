SELECT frame_id, symbol, msg_partition, type, tick_time, serial, price, size, bid, ask, volume,
       200::DOUBLE AS yesterday_price
FROM feed_trades
UNION ALL
SELECT NULL, symbol, msg_partition, 'heartbeat',
       unnest(generate_series(date_trunc('second', min(tick_time)), max(tick_time), INTERVAL 1 SECOND)),
       'heartbeat_serial', 0, 0, 0, 0, 0, 200
FROM feed_trades
GROUP BY symbol, msg_partition, trade_date
