WITH minutes AS (
    SELECT date_trunc('minute', start_time) AS minute_start, symbol,
           last(price ORDER BY start_time) AS price,
           last(price_change_percentage ORDER BY start_time) AS change,
           sum(size_per_sec)::BIGINT AS minute_size
    FROM traded_bars
    GROUP BY 1, 2
)
SELECT minute_start, if(change > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (
           PARTITION BY minute_start, side ORDER BY abs(change) DESC, minute_size DESC, symbol
       ))::INTEGER AS place,
       symbol, price, change AS price_change_percentage, minute_size
FROM minutes
WHERE change <> 0
QUALIFY place <= 10
