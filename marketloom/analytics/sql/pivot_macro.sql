-- uses: macro_values, model_series
PIVOT (
    SELECT observation_date AS full_date, lower(series_id) AS name, value
    FROM macro_values SEMI JOIN model_series USING (series_id)
)
ON name IN ('fedfunds', 'cpiaucsl', 'unrate', 'gs10', 'indpro', 'payems', 'm2sl')
USING max(value)
ORDER BY full_date
