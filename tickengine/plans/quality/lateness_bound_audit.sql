WITH lags AS (
    SELECT *, epoch_us(max(tick_time) OVER (ORDER BY tick_id)) - epoch_us(tick_time) AS lag_us
    FROM (SELECT DISTINCT * FROM usable_ticks)
)
SELECT trade_date, bound_seconds, count(*) AS tick_count,
       count(*) FILTER (lag_us > bound_seconds * 1000000) AS late_count,
       count(DISTINCT (symbol, date_trunc('second', tick_time)))
           FILTER (lag_us > bound_seconds * 1000000) AS affected_bars,
       max(lag_us) AS max_lag_us
FROM lags, (SELECT unnest([0, 1, 5, 15, 30, 60, 300]) AS bound_seconds)
GROUP BY trade_date, bound_seconds
