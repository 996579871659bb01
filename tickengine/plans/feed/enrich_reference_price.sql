WITH closes AS (
    SELECT symbol, trade_date, arg_max(yesterday_price, price_id) AS previous_close
    FROM reference_prices
    WHERE yesterday_price IS NOT NULL
    GROUP BY ALL
),
enriched AS (
    SELECT DISTINCT tick_id, symbol, tick_time, price,
           coalesce(previous_close, 200) AS yesterday_price, previous_close IS NULL AS used_default
    FROM usable_ticks LEFT JOIN closes USING (symbol, trade_date)
    WHERE type <> 'heartbeat'
)
SELECT *,
       CASE WHEN price IS NULL THEN NULL
            WHEN yesterday_price = 0 THEN 0
            ELSE round((100 * (price - yesterday_price) / yesterday_price)::DECIMAL(38, 8), 2)::DOUBLE
       END AS price_change_percentage
FROM enriched
