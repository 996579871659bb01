SELECT bar_id, 'stored' AS origin, trade_date, symbol, start_time,
       real_data_count, filled_data_count, size_per_sec, vwap_price_per_sec
FROM bar_rows ANTI JOIN usable_ticks USING (trade_date)
UNION ALL
SELECT NULL, 'rebuilt', trade_date, symbol, date_trunc('second', tick_time) AS start_time,
       count(*) FILTER (type <> 'heartbeat'),
       count(*) FILTER (type = 'heartbeat'),
       coalesce(sum(size) FILTER (type <> 'heartbeat'), 0)::BIGINT AS lots,
       coalesce(sum(price * size) FILTER (type <> 'heartbeat') / nullif(lots, 0), 0)
FROM usable_ticks
GROUP BY trade_date, symbol, start_time
