-- uses: macro_releases
WITH calendars AS (
    SELECT series_id, last_day(unnest(generate_series(
        date_trunc('month', min(ingested_at)),
        (SELECT max(ingested_at) FROM macro_releases),
        INTERVAL 1 MONTH
    ))) AS month_end
    FROM macro_releases
    GROUP BY series_id
)
SELECT series_id, month_end, observation_date, value
FROM calendars JOIN macro_releases USING (series_id)
WHERE ingested_at::DATE <= month_end
QUALIFY row_number() OVER (
    PARTITION BY series_id, month_end ORDER BY observation_date DESC, ingested_at DESC
) = 1
