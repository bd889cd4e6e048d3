-- uses: current_bars, asset_dimension
SELECT strftime(price_date, '%Y%m%d')::INT AS date_key, asset_key, source,
    open, high, low, close, adjusted_close, volume, ingested_at
FROM current_bars JOIN asset_dimension USING (symbol)
