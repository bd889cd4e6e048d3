-- uses: yahoo_normalize, tiingo_decode, fred_decode, raw_prices
WITH requests (source, entity, request_id, requested_at, good) AS (
    SELECT 'yahoo', symbol, request_id, requested_at, good FROM yahoo_responses
    UNION ALL SELECT 'tiingo', symbol, request_id, requested_at, good FROM tiingo_responses
    UNION ALL SELECT 'fred', series_id, request_id, requested_at, good FROM fred_responses
), reloads AS (
    SELECT *, lag(request_id) OVER (PARTITION BY source, entity ORDER BY delivery_date) AS replaced
    FROM (
        SELECT source, entity, requested_at::DATE AS delivery_date,
            arg_max(request_id, (requested_at, request_id)) AS request_id
        FROM requests WHERE good GROUP BY ALL
    )
), prices AS (
    -- The rows that were stored at the start have no request.
    FROM raw_prices
    UNION ALL BY NAME SELECT 'yahoo' AS source, * FROM yahoo_normalize
    UNION ALL BY NAME SELECT 'tiingo' AS source, * FROM tiingo_decode
), facts (source, entity, request_id, full_date, content) AS (
    SELECT source, symbol, request_id, price_date,
        (open, high, low, close, adjusted_close, volume)::VARCHAR
    FROM prices SEMI JOIN asset_listings USING (symbol)
    WHERE price_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, symbol, request_id, price_date
        ORDER BY ingested_at DESC, adjusted_close DESC, close DESC, open DESC, high DESC, low DESC,
            volume DESC
    )
    UNION ALL
    SELECT 'fred', series_id, request_id, observation_date, [value]::VARCHAR
    FROM (FROM fred_observations UNION ALL BY NAME FROM fred_decode)
    SEMI JOIN series_listings USING (series_id)
    WHERE observation_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY series_id, request_id, observation_date ORDER BY ingested_at DESC, value DESC
    )
), compared AS (
    SELECT source, delivery_date, entity, full_date,
        max(content) FILTER (facts.request_id IS NOT DISTINCT FROM replaced) AS old,
        max(content) FILTER (facts.request_id = reloads.request_id) AS new
    FROM reloads LEFT JOIN facts USING (source, entity)
    GROUP BY ALL
), counted AS (
    SELECT source, delivery_date, count(DISTINCT entity) AS reloaded,
        count(new) FILTER (old IS NULL) AS inserted,
        count(*) FILTER (old != new) AS updated,
        count(old) FILTER (new IS NULL) AS deleted
    FROM (SELECT DISTINCT source, requested_at::DATE AS delivery_date FROM requests)
    LEFT JOIN compared USING (source, delivery_date)
    GROUP BY ALL
)
SELECT *, (
    (SELECT count(*) FROM facts WHERE request_id IS NULL AND facts.source = counted.source)
    + sum(inserted - deleted) OVER (PARTITION BY source ORDER BY delivery_date)
)::BIGINT AS fact_rows
FROM counted
