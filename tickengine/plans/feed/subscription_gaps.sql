SELECT symbol,
       CASE WHEN msg_partition IS NULL THEN 'unsubscribed'
            WHEN count(tick_id) = 0 THEN 'silent'
            WHEN count(*) FILTER (type <> 'heartbeat') = 0 THEN 'no_trades' END AS status,
       msg_partition,
       count(tick_id) AS tick_count,
       count(*) FILTER (type <> 'heartbeat') AS real_count,
       timezone('UTC', max(received_at)) AS last_received_at
FROM ticks FULL JOIN subscriptions USING (symbol)
WHERE symbol IS NOT NULL
GROUP BY symbol, msg_partition
HAVING status IS NOT NULL
