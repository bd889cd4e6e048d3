-- uses: fred_responses
SELECT * FROM fred_observations ANTI JOIN (FROM fred_responses WHERE loaded) USING (series_id)
UNION ALL
SELECT series_id, unnest(figures, recursive := true), requested_at FROM fred_responses WHERE loaded
