-- uses: current_bars, date_dimension, asset_dimension
SELECT date_key, asset_key, source, open, high, low, close, adjusted_close, volume
FROM current_bars
JOIN date_dimension ON full_date = price_date
JOIN asset_dimension USING (symbol)
