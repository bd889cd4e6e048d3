-- All three raw tables in one shape.
-- uses: raw_prices
SELECT source, symbol AS entity, price_date AS full_date, ingested_at, adjusted_close AS value,
    [open, high, low, close, adjusted_close, volume]::VARCHAR AS content
FROM raw_prices
UNION ALL
SELECT 'fred', series_id, observation_date, ingested_at, value, [value]::VARCHAR
FROM fred_observations
