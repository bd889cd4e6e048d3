-- uses: vendor_prices
SELECT source, symbol, min(price_date) AS first_date, max(price_date) AS last_date, price,
    count(*) AS run_length
FROM (
    SELECT *, row_number() OVER (PARTITION BY source, symbol ORDER BY price_date)
        - row_number() OVER (PARTITION BY source, symbol, price ORDER BY price_date) AS run
    FROM vendor_prices
)
GROUP BY source, symbol, price, run
HAVING run_length >= 5
