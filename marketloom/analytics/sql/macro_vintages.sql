-- uses: macro_releases
SELECT series_id, observation_date, (row_number() OVER loads)::INT AS vintage_no, value,
    ingested_at AS valid_from, lead(ingested_at) OVER loads AS valid_to
FROM (
    SELECT * FROM macro_releases
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY ingested_at)
)
WINDOW loads AS (PARTITION BY series_id, observation_date ORDER BY ingested_at)
