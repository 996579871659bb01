WITH seconds AS (
    SELECT symbol, unnest(generate_series(min(start_time), max(start_time), INTERVAL 1 SECOND)) AS instant
    FROM traded_bars
    GROUP BY symbol, trade_date
)
SELECT seconds.symbol, instant AS start_time, price, price_change_percentage,
       date_diff('second', bar.start_time, instant) AS stale_seconds,
       if(bar.start_time = instant, size_per_sec, 0) AS size_per_sec
FROM seconds
ASOF JOIN traded_bars AS bar ON bar.symbol = seconds.symbol AND instant >= bar.start_time
