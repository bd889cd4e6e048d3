-- uses: current_bars
SELECT 1 AS attempt, count(*) AS offered_rows, 0::BIGINT AS null_key_rows,
    0::BIGINT AS repeated_keys, true AS accepted, count(*) AS stored_rows
FROM current_bars
UNION ALL
SELECT 2, coalesce(sum(n), 0)::BIGINT,
    coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS keyless,
    count(*) FILTER (keyed AND n > 1) AS repeated,
    keyless = 0 AND repeated = 0,
    count(*) FILTER (keyed)
FROM (
    SELECT symbol IS NOT NULL AND price_date IS NOT NULL AS keyed, count(*) AS n
    FROM raw_prices
    GROUP BY source, symbol, price_date
)
