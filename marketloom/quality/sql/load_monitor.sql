-- uses: raw_rows
SELECT source, load_date, count(*) AS row_count, count(DISTINCT entity) AS entity_count,
    count(DISTINCT (entity, full_date)) FILTER (keyed AND load_date = first_load) AS new_keys,
    count(DISTINCT (entity, full_date)) FILTER (keyed AND load_date > first_load) AS resent_keys,
    (max(load_date - full_date) FILTER (keyed AND load_date = first_load))::INT AS max_delay_days
FROM (
    SELECT *, ingested_at::DATE AS load_date, entity IS NOT NULL AND full_date IS NOT NULL AS keyed,
        min(ingested_at::DATE) OVER (PARTITION BY source, entity, full_date) AS first_load
    FROM raw_rows
    WHERE ingested_at IS NOT NULL
)
GROUP BY source, load_date
