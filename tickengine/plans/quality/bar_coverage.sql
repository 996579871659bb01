WITH runs AS (
    SELECT *, coalesce(date_diff(
               'second', start_time, lead(start_time) OVER (PARTITION BY symbol, trade_date ORDER BY start_time)
           ) - 1, 0) AS quiet
    FROM (SELECT DISTINCT symbol, trade_date, start_time FROM keyed_bars WHERE real_or_filled = 'real')
),
days AS (
    SELECT symbol, trade_date, min(start_time) AS first_real, max(start_time) AS last_real,
           date_diff('second', first_real, last_real) + 1 AS span,
           count(*) AS real_seconds,
           max(quiet) AS longest_quiet,
           first(start_time + INTERVAL 1 SECOND ORDER BY quiet DESC, start_time) FILTER (quiet > 0)
               AS longest_quiet_start
    FROM runs
    GROUP BY symbol, trade_date
),
stored AS (
    SELECT symbol, trade_date, count(DISTINCT start_time) AS stored_seconds
    FROM days JOIN keyed_bars USING (symbol, trade_date)
    WHERE start_time BETWEEN first_real AND last_real
    GROUP BY ALL
)
SELECT symbol, trade_date, first_real, last_real, real_seconds,
       stored_seconds - real_seconds AS filled_seconds, span - stored_seconds AS missing_seconds,
       real_seconds / span AS real_share, longest_quiet, longest_quiet_start
FROM days JOIN stored USING (symbol, trade_date)
