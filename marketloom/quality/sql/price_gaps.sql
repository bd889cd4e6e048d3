-- uses: closing_prices
WITH skipped AS (
    SELECT symbol, price_date, previous + unnest(range(1, price_date - previous))::INT AS day
    FROM (
        SELECT *, lag(price_date) OVER (PARTITION BY symbol ORDER BY price_date) AS previous
        FROM closing_prices
    )
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM skipped
WHERE day IN (SELECT price_date FROM closing_prices WHERE symbol != '^VIX')
GROUP BY symbol, price_date
