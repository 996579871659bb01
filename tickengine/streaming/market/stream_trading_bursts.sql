WITH openings AS (
    SELECT *, tick_time > lag(tick_time) OVER (PARTITION BY symbol ORDER BY tick_time) + INTERVAL 2 SECOND
               AS opens_burst
    FROM trades
    WHERE received_at <= tick_time + INTERVAL 30 SECOND
)
SELECT symbol, min(tick_time) AS first_time, max(tick_time) AS last_time, count(*) AS trade_count,
       sum(size)::BIGINT AS traded_size, sum(price * size) / sum(size) AS vwap,
       max(price) AS high_price, min(price) AS low_price
FROM (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY symbol ORDER BY tick_time) AS burst
    FROM openings
)
GROUP BY symbol, burst
