SELECT tick_id, symbol, tick_time, serial, price, size, volume, received_at,
       count(*) OVER trade AS copy_count,
       count(DISTINCT tick_id) OVER trade AS delivery_count
FROM usable_ticks
WHERE type <> 'heartbeat'
WINDOW trade AS (PARTITION BY symbol, tick_time, serial, if(serial IS NULL, tick_id, NULL))
QUALIFY row_number() OVER (trade ORDER BY tick_id) = 1
