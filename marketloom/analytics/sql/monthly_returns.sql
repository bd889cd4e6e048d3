-- uses: closing_prices
WITH calendars AS (
    SELECT symbol, last_day(unnest(generate_series(
        date_trunc('month', min(price_date)), max(price_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM closing_prices
    GROUP BY symbol
), closes AS (
    SELECT *, last_day(price_date) AS month_end
    FROM closing_prices
    QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol, last_day(price_date))
)
SELECT symbol, month_end, price_date, price,
    price::DOUBLE / nullif(lag(price) OVER months, 0)::DOUBLE - 1 AS monthly_return
FROM calendars LEFT JOIN closes USING (symbol, month_end)
WINDOW months AS (PARTITION BY symbol ORDER BY month_end)
