SELECT resolution, symbol,
       time_bucket(to_seconds(seconds), start_time + INTERVAL 8 HOUR) - INTERVAL 8 HOUR AS period_start,
       arg_min(price, start_time) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       arg_max(price, start_time) AS close_price,
       sum(price * size_per_sec) / sum(size_per_sec) AS vwap,
       sum(size_per_sec)::BIGINT AS traded_size,
       count(*) AS bar_count
FROM traded_bars, (VALUES ('15s', 15), ('1m', 60), ('5m', 300), ('1d', 86400)) AS lengths(resolution, seconds)
GROUP BY ALL
