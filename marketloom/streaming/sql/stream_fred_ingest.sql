-- uses: fred_responses
SELECT series_id, unnest(figures, recursive := true), request_id FROM fred_responses WHERE loaded
