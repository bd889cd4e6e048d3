-- uses: closing_prices, macro_releases, model_series
WITH known AS (
    SELECT price_date, lower(series_id) AS name,
        arg_max(value, (observation_date, ingested_at)) AS value
    FROM (SELECT DISTINCT price_date FROM closing_prices)
    JOIN (FROM macro_releases SEMI JOIN model_series USING (series_id))
        ON ingested_at::DATE < price_date
    GROUP BY ALL
)
SELECT *
FROM closing_prices
LEFT JOIN (
    PIVOT known
    ON name IN ('fedfunds', 'cpiaucsl', 'unrate', 'gs10', 'indpro', 'payems', 'm2sl')
    USING max(value)
) USING (price_date)
