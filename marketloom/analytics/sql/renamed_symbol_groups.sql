-- uses: current_bars
WITH RECURSIVE bars AS (
    SELECT * FROM current_bars WHERE source = 'yahoo'
), links AS (
    SELECT a.symbol, b.symbol AS other
    FROM bars a JOIN bars b USING (price_date, open, high, low, close, volume)
    WHERE least(open, high, low, close, volume) > 0
    GROUP BY ALL
    HAVING count(*) >= 5
), reachable (origin, symbol) AS (
    SELECT symbol, symbol FROM bars
    UNION
    SELECT origin, other FROM reachable JOIN links USING (symbol)
)
SELECT origin AS symbol, min(reachable.symbol) AS group_symbol, count(*) AS group_size
FROM reachable
GROUP BY origin
