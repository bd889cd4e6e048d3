-- The adjusted closes that the analytics use.
-- uses: vendor_prices
SELECT symbol, price_date, price FROM vendor_prices WHERE source = 'yahoo'
