WITH received AS (
    SELECT * FROM usable_ticks
    WHERE type <> 'heartbeat' AND volume IS NOT NULL AND size > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, tick_time, volume ORDER BY tick_id) = 1
),
jumps AS (
    SELECT *, volume::BIGINT - size
               - lag(volume) OVER (PARTITION BY symbol, trade_date ORDER BY tick_time, volume) AS jump
    FROM received
)
SELECT symbol, trade_date, count(*) AS trade_count, sum(size)::BIGINT AS received_size,
       count(*) FILTER (jump > 0) AS gap_count,
       coalesce(sum(jump) FILTER (jump > 0), 0)::BIGINT AS missed_size,
       count(*) FILTER (jump < 0) AS conflict_count,
       min(tick_time) FILTER (jump > 0) AS first_gap_at
FROM jumps
GROUP BY ALL
