WITH kept AS (
    SELECT *, msg_time <= tick_time + INTERVAL 30 SECOND AS is_timely,
           type <> 'heartbeat' AND price > 0 AND size > 0 AS is_trade,
           date_trunc('second', tick_time) AS bar_start
    FROM topic_ticks
),
placed AS (
    SELECT *, max(tick_time) FILTER (is_timely) OVER () AS clock,
           lag(tick_time) OVER (PARTITION BY symbol, is_timely, is_trade ORDER BY tick_time) AS previous,
           row_number() OVER (PARTITION BY symbol, is_trade ORDER BY tick_time DESC, record_id DESC) AS age
    FROM kept
)
SELECT symbol, count(*) AS archived_count,
       count(DISTINCT bar_start) FILTER (is_timely AND bar_start + INTERVAL 31 SECOND <= clock)
           AS closed_bar_count,
       count(*) FILTER (is_timely AND is_trade AND coalesce(tick_time > previous + INTERVAL 2 SECOND, true))
           AS burst_count,
       max(tick_time) FILTER (is_trade) AS last_time,
       max(price) FILTER (is_trade AND age = 1) AS last_price
FROM placed
GROUP BY symbol
