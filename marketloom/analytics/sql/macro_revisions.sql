-- uses: macro_releases
SELECT series_id, count(*) AS observations, count(*) FILTER (revision != 0) AS revised,
    avg(revision)::DOUBLE AS mean_revision, avg(abs(revision))::DOUBLE AS mean_abs_revision,
    median(lag_days::DOUBLE) AS median_lag_days
FROM (
    SELECT series_id,
        arg_max(value, ingested_at)::DECIMAL(38, 6) - arg_min(value, ingested_at) AS revision,
        min(ingested_at)::DATE - observation_date AS lag_days
    FROM macro_releases
    GROUP BY series_id, observation_date
)
GROUP BY series_id
