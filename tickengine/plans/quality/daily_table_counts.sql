WITH stored AS (
    SELECT 'sec_table_' AS prefix, trade_date, symbol, start_time, '' AS ma_type FROM bar_rows
    UNION ALL
    SELECT 'MA_table_', trade_date, symbol, start_time, ma_type FROM average_rows
)
SELECT prefix || coalesce(strftime(trade_date, '%Y_%m_%d'), 'unknown') AS table_name, trade_date,
       count(*) AS row_count,
       count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (is_keyless) AS keyless_count,
       count(DISTINCT (symbol, start_time, ma_type)) FILTER (NOT is_keyless) AS key_count,
       row_count - keyless_count - key_count AS repeated_count,
       min(start_time) AS first_start,
       max(start_time) AS last_start
FROM (SELECT *, symbol IS NULL OR start_time IS NULL OR ma_type IS NULL AS is_keyless FROM stored)
GROUP BY prefix, trade_date
