-- uses: fred_responses
SELECT request_id, series_id, unnest(figures, recursive := true), requested_at AS ingested_at
FROM fred_responses
WHERE good
