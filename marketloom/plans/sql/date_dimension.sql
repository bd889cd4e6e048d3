-- uses: raw_prices
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
    year(full_date)::INT AS year, month(full_date)::INT AS month,
    day(full_date)::INT AS day, quarter(full_date)::INT AS quarter
FROM (
    SELECT price_date AS full_date FROM raw_prices WHERE symbol IS NOT NULL
    UNION
    SELECT observation_date FROM fred_observations
)
WHERE full_date IS NOT NULL
