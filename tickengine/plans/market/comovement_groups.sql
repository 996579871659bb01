WITH RECURSIVE links AS (
    SELECT a.symbol, b.symbol AS partner
    FROM slot_returns AS a JOIN slot_returns AS b ON a.slot = b.slot AND a.symbol <> b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 30
       AND least(stddev_pop(a.log_return), stddev_pop(b.log_return)) > 1e-9
       AND corr(a.log_return, b.log_return) >= 0.5
),
reachable(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM slot_returns
    UNION
    SELECT reachable.symbol, partner FROM reachable JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reachable.symbol) AS link_count
FROM reachable
GROUP BY symbol
