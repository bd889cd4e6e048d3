-- Every macro request, whether its response is good, and the rows that it holds.
WITH bodies AS (
    SELECT *, CASE WHEN http_status = 200 THEN try_cast(body AS JSON) END AS document
    FROM fred_payloads
), elements AS (
    SELECT request_id, unnest(json_extract(document, '$.observations[*]')) AS element FROM bodies
), fields AS (
    SELECT request_id,
        json_type(element, '$.date') AS date_type,
        json_type(element, '$.value') AS value_type,
        json_extract_string(element, '$.date') AS date_text,
        json_extract_string(element, '$.value') AS value_text,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS observation_date,
        CASE WHEN value_type = 'VARCHAR' AND regexp_full_match(value_text, '[+-]?\d+(\.\d+)?')
            THEN try_cast(value_text AS DECIMAL(18, 6)) END AS value
    FROM elements
), verdicts AS (
    SELECT request_id,
        bool_and(date_type IS NOT NULL AND value_type IS NOT NULL AND (
            value_text IS NOT DISTINCT FROM '.'
            OR ((date_type = 'NULL' OR observation_date IS NOT NULL)
                AND (value_type = 'NULL' OR value IS NOT NULL))
        )) AS sound,
        list(struct_pack(observation_date, value))
            FILTER (value_text IS DISTINCT FROM '.') AS figures
    FROM fields
    GROUP BY request_id
)
SELECT request_id, series_id, requested_at, figures,
    json_type(document, '$.observations') IS NOT DISTINCT FROM 'ARRAY'
        AND coalesce(sound, true) AS good,
    good AND row_number() OVER (
        PARTITION BY series_id, good ORDER BY requested_at DESC, request_id DESC
    ) = 1 AS loaded
FROM bodies LEFT JOIN verdicts USING (request_id)
