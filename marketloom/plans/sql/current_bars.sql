-- The bar in force per source, symbol and day.
-- uses: raw_prices
SELECT *
FROM raw_prices
WHERE symbol IS NOT NULL AND price_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, symbol, price_date
    ORDER BY ingested_at DESC NULLS LAST, adjusted_close DESC NULLS LAST, close DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST
) = 1
