WITH slots AS (
    SELECT time_bucket(INTERVAL 15 SECOND, start_time) AS slot_start, trade_date,
           count(DISTINCT symbol) AS traded_symbols, sum(size_per_sec)::BIGINT AS traded_size
    FROM traded_bars
    GROUP BY ALL
),
states AS (
    SELECT slot_start, traded_symbols, traded_size, symbol,
           arg_max_null(price_change_percentage, start_time) AS change
    FROM slots JOIN traded_bars USING (trade_date)
    WHERE start_time < slot_start + INTERVAL 15 SECOND
    GROUP BY ALL
)
SELECT slot_start,
       count(*) FILTER (change > 0) AS up_count,
       count(*) FILTER (change < 0) AS down_count,
       count(*) FILTER (change = 0) AS flat_count,
       count(*) FILTER (change IS NULL) AS unknown_count,
       traded_symbols, traded_size
FROM states
GROUP BY ALL
