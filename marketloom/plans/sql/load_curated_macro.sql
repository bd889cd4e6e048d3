-- uses: current_observations, date_dimension, series_dimension
SELECT date_key, macro_series_key, value
FROM current_observations
JOIN date_dimension ON full_date = observation_date
JOIN series_dimension USING (series_id)
