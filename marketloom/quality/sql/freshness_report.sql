-- uses: raw_rows, listed_entities
SELECT source, entity, last_date, last_ingested_at, (newest - last_date)::INT AS days_behind
FROM listed_entities
LEFT JOIN (
    SELECT source, entity, max(full_date) AS last_date, max(ingested_at) AS last_ingested_at,
        max(max(full_date)) OVER (PARTITION BY source) AS newest
    FROM raw_rows
    WHERE entity IS NOT NULL AND full_date IS NOT NULL AND value IS NOT NULL
    GROUP BY source, entity
) USING (source, entity)
