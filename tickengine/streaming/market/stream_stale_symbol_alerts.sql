WITH seconds AS (
    SELECT symbol, date_trunc('second', start_time) AS instant,
           count(*) FILTER (real_or_filled = 'real') > 0 AS is_real
    FROM topic_bars
    WHERE msg_time <= start_time + INTERVAL 30 SECOND
    GROUP BY ALL
),
runs AS (
    SELECT symbol, min(instant) AS quiet_from, max(instant) + INTERVAL 1 SECOND AS quiet_until,
           count(*) AS quiet_seconds
    FROM (
        SELECT *, epoch(instant) - row_number() OVER (PARTITION BY symbol ORDER BY instant) AS run
        FROM seconds
        WHERE NOT is_real
    )
    GROUP BY symbol, run
)
SELECT runs.*, coalesce(is_real, false) AS resumed
FROM runs LEFT JOIN seconds ON seconds.symbol = runs.symbol AND instant = quiet_until
WHERE quiet_seconds >= 5
