-- The current macro values.
-- uses: current_observations
SELECT series_id, observation_date, value FROM current_observations WHERE value IS NOT NULL
