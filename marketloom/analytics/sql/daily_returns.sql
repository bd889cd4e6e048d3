-- uses: closing_prices
WITH calendars AS (
    SELECT symbol, price_date FROM closing_prices
    UNION
    SELECT symbol, unnest((SELECT list(price_date) FROM closing_prices WHERE symbol = '^VIX'))
    FROM (SELECT DISTINCT symbol FROM closing_prices)
)
SELECT symbol, price_date, price,
    price::DOUBLE / nullif(lag(price) OVER days, 0)::DOUBLE - 1 AS daily_return
FROM calendars LEFT JOIN closing_prices USING (symbol, price_date)
WINDOW days AS (PARTITION BY symbol ORDER BY price_date)
QUALIFY price IS NOT NULL
