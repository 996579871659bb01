SELECT symbol, date_trunc('minute', tick_time) AS minute_start,
       count(*) AS trade_count,
       count(*) FILTER (is_quoted) AS quoted_count,
       avg(20000 * (ask - bid) / nullif(ask + bid, 0)) FILTER (is_quoted) AS mean_spread_bps,
       sum(if(is_quoted AND price >= ask, size, 0))::BIGINT AS buy_size,
       sum(if(is_quoted AND price <= bid, size, 0))::BIGINT AS sell_size,
       sum(size)::BIGINT - buy_size - sell_size AS other_size,
       (buy_size - sell_size) / nullif(buy_size + sell_size, 0) AS imbalance
FROM (SELECT *, bid > 0 AND ask > bid AS is_quoted FROM trades)
GROUP BY symbol, minute_start
