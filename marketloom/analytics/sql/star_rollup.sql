-- uses: load_curated_market
SELECT source, (3 - grouping(asset_type) - grouping(year) - grouping(quarter))::INT AS depth,
    asset_type, year, quarter,
    count(*) AS fact_rows, count(DISTINCT asset_key) AS asset_count,
    sum(volume)::DECIMAL(38, 0) AS total_volume
FROM load_curated_market JOIN asset_dimension USING (asset_key) JOIN date_dimension USING (date_key)
GROUP BY source, ROLLUP (asset_type, year, quarter)
