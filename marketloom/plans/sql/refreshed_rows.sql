-- All raw rows after the three ingests, and whether each is in force and listed.
-- uses: ingest_yahoo, ingest_tiingo, ingest_fred
SELECT *,
    entity IS NOT NULL AND full_date IS NOT NULL AND row_number() OVER (
        PARTITION BY source, entity, full_date
        ORDER BY ingested_at DESC NULLS LAST, value DESC NULLS LAST
    ) = 1 AS in_force,
    CASE source
        WHEN 'fred' THEN entity IN (SELECT series_id FROM series_listings)
        ELSE entity IN (SELECT symbol FROM asset_listings)
    END AS listed
FROM (
    SELECT 'yahoo', symbol, price_date, adjusted_close, ingested_at FROM ingest_yahoo
    UNION ALL
    SELECT 'tiingo', symbol, price_date, adjusted_close, ingested_at FROM ingest_tiingo
    UNION ALL
    SELECT 'fred', series_id, observation_date, value, ingested_at FROM ingest_fred
) AS loaded (source, entity, full_date, value, ingested_at)
