-- The macro row in force per series and date.
SELECT *
FROM fred_observations
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, observation_date
    ORDER BY ingested_at DESC NULLS LAST, value DESC NULLS LAST
) = 1
