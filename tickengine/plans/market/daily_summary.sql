WITH days AS (
    SELECT symbol, trade_date,
           first(price ORDER BY tick_time, tick_id) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           last(price ORDER BY tick_time, tick_id) AS close_price,
           count(*) AS trade_count,
           sum(size)::BIGINT AS traded_size,
           sum(price * size) AS turnover
    FROM trades
    GROUP BY ALL
),
closes AS (
    SELECT symbol, trade_date, arg_max(yesterday_price, price_id) AS previous_close
    FROM reference_prices
    WHERE yesterday_price IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, turnover / traded_size AS vwap,
       turnover / sum(turnover) OVER (PARTITION BY trade_date) AS turnover_share,
       coalesce(previous_close, 200) AS yesterday_price,
       round(coalesce(100 * (close_price - yesterday_price) / nullif(yesterday_price, 0), 0)
           ::DECIMAL(38, 8), 2)::DOUBLE AS price_change_percentage
FROM days LEFT JOIN closes USING (symbol, trade_date)
