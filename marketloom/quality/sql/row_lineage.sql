-- uses: raw_rows, listed_entities
SELECT source, ingested_at, count(*) AS raw_rows,
    count(*) FILTER (fate = 'null key') AS null_key_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'unlisted') AS unlisted_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows
FROM (
    SELECT source, ingested_at,
        CASE WHEN r.entity IS NULL OR full_date IS NULL THEN 'null key'
            WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN l.entity IS NULL THEN 'unlisted'
            ELSE 'fact' END AS fate
    FROM raw_rows r LEFT JOIN listed_entities l USING (source, entity)
    WINDOW newest_first AS (
        PARTITION BY source, r.entity, full_date ORDER BY ingested_at DESC NULLS LAST
    )
)
GROUP BY source, ingested_at
