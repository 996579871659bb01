WITH gaps AS (
    SELECT symbol, tick_time AS gap_start,
           lead(tick_time) OVER (PARTITION BY symbol, trade_date ORDER BY tick_time) AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM usable_ticks
    WHERE type = 'heartbeat'
    QUALIFY gap_us > 2000000
)
SELECT gaps.*, count(DISTINCT tick_id) AS trade_count,
       if(count(tick_id) = 0, 'no_ticks', 'heartbeat_only') AS kind
FROM gaps
LEFT JOIN usable_ticks AS tick
  ON tick.symbol = gaps.symbol AND type <> 'heartbeat' AND tick_time > gap_start AND tick_time < gap_end
GROUP BY ALL
