WITH levels AS (
    SELECT symbol, trade_date, price, count(*) AS trade_count, sum(size)::BIGINT AS traded_size
    FROM trades
    GROUP BY ALL
)
SELECT *, traded_size / sum(traded_size) OVER symbol_day AS size_share,
       (sum(traded_size) OVER (symbol_day ORDER BY price))::BIGINT AS cumulative_size,
       row_number() OVER (symbol_day ORDER BY traded_size DESC, price) = 1 AS is_peak
FROM levels
WINDOW symbol_day AS (PARTITION BY symbol, trade_date)
