-- uses: current_observations
SELECT observation_date AS full_date, series_id, value
FROM current_observations SEMI JOIN series_listings USING (series_id)
ORDER BY full_date
