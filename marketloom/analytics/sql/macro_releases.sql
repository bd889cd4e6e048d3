-- One value per observation and load.
SELECT series_id, observation_date, ingested_at, max(value) AS value
FROM fred_observations
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
    AND ingested_at IS NOT NULL AND fred_observations.value IS NOT NULL
GROUP BY ALL
