WITH RECURSIVE passes(symbol, trade_date, pass_no, prices) AS (
    SELECT symbol, trade_date, 0, list(price) FROM trades GROUP BY symbol, trade_date
    UNION ALL
    SELECT symbol, trade_date, pass_no + 1, remaining
    FROM (
        SELECT *, list_filter(prices, lambda price: abs(price - mean) <= band) AS remaining
        FROM (SELECT *, list_avg(prices) AS mean, 4 * list_stddev_pop(prices) + 0.000001 AS band FROM passes)
    )
    WHERE len(remaining) < len(prices)
),
settled AS (
    SELECT symbol, trade_date, max(pass_no) AS rounds,
           max(list_min(prices)) AS low_price, min(list_max(prices)) AS high_price
    FROM passes
    GROUP BY ALL
)
SELECT symbol, trade_date, count(*) AS trade_count, count(*) FILTER (NOT is_kept) AS dropped_count,
       rounds, low_price, high_price,
       sum(price * size) FILTER (is_kept) / sum(size) FILTER (is_kept) AS clean_vwap,
       sum(price * size) / sum(size) AS raw_vwap
FROM (
    SELECT *, price BETWEEN low_price AND high_price AS is_kept
    FROM trades JOIN settled USING (symbol, trade_date)
)
GROUP BY ALL
