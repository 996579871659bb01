WITH rebuilt AS (
    SELECT symbol, date_trunc('second', tick_time) AS bar_start,
           count(*) FILTER (type <> 'heartbeat') AS reals,
           count(*) FILTER (type = 'heartbeat') AS beats,
           coalesce(sum(size) FILTER (type <> 'heartbeat'), 0) AS lots,
           coalesce(sum(price * size) FILTER (type <> 'heartbeat') / nullif(lots, 0), 0) AS vwap
    FROM usable_ticks
    GROUP BY symbol, bar_start
),
recorded AS (
    SELECT symbol, timezone('UTC', start_time) AS bar_start,
           coalesce(sum(real_data_count), 0) AS reals,
           coalesce(sum(filled_data_count), 0) AS beats,
           coalesce(sum(size_per_sec), 0) AS lots,
           coalesce(sum(vwap_price_per_sec * size_per_sec) / nullif(lots, 0), 0) AS vwap
    FROM (SELECT DISTINCT * EXCLUDE (bar_id, emitted_at) FROM recorded_bars)
    WHERE symbol IS NOT NULL AND start_time IS NOT NULL
    GROUP BY symbol, bar_start
),
outcomes AS (
    SELECT symbol, (bar_start + INTERVAL 8 HOUR)::DATE AS trade_date,
           CASE WHEN b.lots IS NULL THEN 'missing'
                WHEN a.lots IS NULL THEN 'extra'
                WHEN a.reals = b.reals AND a.beats = b.beats AND a.lots = b.lots
                     AND abs(a.vwap - b.vwap) <= 0.005001 THEN 'matching'
                ELSE 'differing' END AS outcome
    FROM rebuilt AS a FULL JOIN recorded AS b USING (symbol, bar_start)
)
SELECT symbol, trade_date,
       count(*) FILTER (outcome = 'matching') AS matching_count,
       count(*) FILTER (outcome = 'differing') AS differing_count,
       count(*) FILTER (outcome = 'missing') AS missing_count,
       count(*) FILTER (outcome = 'extra') AS extra_count,
       trade_date IN (
           SELECT trade_date FROM outcomes GROUP BY trade_date
           HAVING bool_or(outcome <> 'extra') AND bool_or(outcome <> 'matching')
       ) AS day_needs_backfill
FROM outcomes
GROUP BY symbol, trade_date
