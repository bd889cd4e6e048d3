-- uses: macro_values
WITH calendars AS (
    SELECT series_id, last_day(unnest(generate_series(
        date_trunc('month', min(observation_date)),
        (SELECT max(observation_date) FROM macro_values),
        INTERVAL 1 MONTH
    ))) AS month_end
    FROM macro_values
    GROUP BY series_id
)
SELECT c.series_id, month_end, value AS level, observation_date,
    last_day(observation_date) < month_end AS filled
FROM calendars c
ASOF JOIN macro_values v ON v.series_id = c.series_id AND month_end >= observation_date
