-- uses: yahoo_responses, tiingo_responses, fred_responses
SELECT source, entity,
    count(*) AS requests,
    count(*) FILTER (NOT good) AS rejected,
    max(request_id) FILTER (loaded) AS loaded_request_id,
    coalesce(max(size) FILTER (loaded), 0) AS rows_loaded
FROM (
    SELECT 'yahoo', symbol, request_id, good, loaded, len(figures) FROM yahoo_responses
    UNION ALL
    SELECT 'tiingo', symbol, request_id, good, loaded, len(figures) FROM tiingo_responses
    UNION ALL
    SELECT 'fred', series_id, request_id, good, loaded, len(figures) FROM fred_responses
) AS landed (source, entity, request_id, good, loaded, size)
GROUP BY ALL
