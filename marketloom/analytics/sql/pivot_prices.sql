-- uses: closing_prices
SELECT price_date AS full_date,
    max(price) FILTER (symbol = 'SPY') AS spy,
    max(price) FILTER (symbol = '^VIX') AS vix
FROM closing_prices
WHERE symbol IN ('SPY', '^VIX')
GROUP BY ALL
ORDER BY full_date
