-- uses: current_bars
SELECT price_date AS full_date, symbol, source, adjusted_close
FROM current_bars SEMI JOIN asset_listings USING (symbol)
WHERE source = 'yahoo'
ORDER BY full_date
