-- uses: vendor_prices
SELECT symbol, price_date, y.price AS yahoo_price, t.price AS tiingo_price,
    t.price::DECIMAL(38, 6) - y.price AS difference,
    CASE WHEN t.price IS NULL THEN 'only_yahoo' WHEN y.price IS NULL THEN 'only_tiingo'
        WHEN 1000 * abs(difference) <= abs(y.price) THEN 'match' ELSE 'mismatch' END AS status
FROM (FROM vendor_prices WHERE source = 'yahoo') y
FULL JOIN (FROM vendor_prices WHERE source = 'tiingo') t USING (symbol, price_date)
