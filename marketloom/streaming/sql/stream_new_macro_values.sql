SELECT DISTINCT series_id, observation_date, value
FROM fred_observations
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL
