-- uses: yahoo_responses
SELECT request_id, symbol, unnest(figures, recursive := true), requested_at AS ingested_at
FROM yahoo_responses
WHERE good
