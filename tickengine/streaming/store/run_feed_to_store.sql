WITH seconds AS (
    SELECT symbol, unnest(generate_series(
               date_trunc('second', min(tick_time)), max(tick_time), INTERVAL 1 SECOND
           )) AS bar_start
    FROM feed_trades
    GROUP BY symbol, trade_date
),
prices AS (
    SELECT symbol, date_trunc('second', tick_time) AS bar_start,
           coalesce(sum(price * size), 0) / nullif(sum(size), 0) AS price
    FROM feed_trades
    WHERE type <> 'heartbeat'
    GROUP BY symbol, bar_start
),
bars AS (SELECT * FROM seconds LEFT JOIN prices USING (symbol, bar_start)),
stored AS (
    SELECT symbol, 'per_sec_data' AS series, bar_start AS start_time, coalesce(price, 0) AS value FROM bars
    UNION ALL
    SELECT symbol, window_type, bar_start - back, round(coalesce(avg(price), 0)::DECIMAL(38, 8), 2)::DOUBLE
    FROM bars, window_offsets
    GROUP BY 1, 2, 3
)
SELECT symbol, (start_time + INTERVAL 8 HOUR)::DATE AS trade_date, series,
       count(*) AS row_count, count(*) FILTER (value <> 0) AS priced_count, sum(value) AS value_sum
FROM stored
GROUP BY ALL
