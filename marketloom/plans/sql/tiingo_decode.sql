-- uses: tiingo_responses
SELECT * EXCLUDE (place)
FROM (
    SELECT request_id, symbol, unnest(figures, recursive := true), requested_at AS ingested_at
    FROM tiingo_responses
    WHERE good
)
