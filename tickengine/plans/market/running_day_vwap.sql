SELECT tick_id, symbol, tick_time, price,
       count(*) OVER so_far AS trade_no,
       (sum(size) OVER so_far)::BIGINT AS day_size,
       sum(price * size) OVER so_far / day_size AS day_vwap,
       max(price) OVER so_far AS day_high,
       min(price) OVER so_far AS day_low
FROM (SELECT DISTINCT * FROM trades)
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY tick_time, tick_id)
