-- uses: load_curated_market, load_curated_macro, model_series
SELECT check_name, observed, expected::BIGINT AS expected, observed = expected AS passed
FROM (
    SELECT 'market_keys', count(*), 0
    FROM load_curated_market
    WHERE date_key IS NULL OR asset_key IS NULL OR source IS NULL
    UNION ALL
    SELECT 'macro_keys', count(*), 0
    FROM load_curated_macro
    WHERE date_key IS NULL OR macro_series_key IS NULL
    UNION ALL
    SELECT 'positive_prices', count(*), 0 FROM load_curated_market WHERE adjusted_close <= 0
    UNION ALL
    SELECT 'series_count', count(*), 7 FROM series_dimension JOIN model_series USING (series_id)
) AS checks (check_name, observed, expected)
