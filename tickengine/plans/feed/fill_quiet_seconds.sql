WITH quiet AS (
    SELECT symbol, unnest(generate_series(
               date_trunc('second', min(tick_time)), max(tick_time), INTERVAL 1 SECOND
           )) AS tick_time
    FROM usable_ticks
    WHERE type <> 'heartbeat'
    GROUP BY symbol, trade_date
    EXCEPT
    SELECT symbol, date_trunc('second', tick_time) FROM usable_ticks
)
SELECT symbol, tick_time, 'heartbeat' AS type, 'heartbeat_serial' AS serial,
       0::DOUBLE AS price, 0 AS size, 0 AS volume, 200::DOUBLE AS yesterday_price
FROM quiet
