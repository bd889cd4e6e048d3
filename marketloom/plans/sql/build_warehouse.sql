-- uses: refreshed_rows
SELECT 'raw.yahoo_prices' AS table_name, count(*) AS row_count, sum(value) AS value_sum
FROM refreshed_rows WHERE source = 'yahoo'
UNION ALL
SELECT 'raw.tiingo_prices', count(*), sum(value) FROM refreshed_rows WHERE source = 'tiingo'
UNION ALL
SELECT 'raw.fred_observations', count(*), sum(value) FROM refreshed_rows WHERE source = 'fred'
UNION ALL
SELECT 'staging.market_prices', count(*), sum(value)
FROM refreshed_rows WHERE source != 'fred' AND in_force
UNION ALL
SELECT 'curated.dim_date', count(DISTINCT full_date), NULL
FROM refreshed_rows WHERE source = 'fred' OR in_force
UNION ALL
SELECT 'curated.dim_asset', count(DISTINCT symbol), NULL FROM asset_listings
UNION ALL
SELECT 'curated.dim_macro_series', count(DISTINCT series_id), NULL FROM series_listings
UNION ALL
SELECT 'curated.fact_market', count(*), sum(value)
FROM refreshed_rows WHERE source != 'fred' AND in_force AND listed
UNION ALL
SELECT 'curated.fact_macro', count(*), sum(value)
FROM refreshed_rows WHERE source = 'fred' AND in_force AND listed
