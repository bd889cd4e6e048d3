-- uses: macro_changes, monthly_returns
WITH readings AS (
    SELECT series_id, last_day(month_end + INTERVAL 1 DAY) AS month_end,
        unnest(['lag_level', 'lag_difference', 'lag_log_growth']) AS feature,
        unnest([lag_level::DOUBLE, lag_difference::DOUBLE, lag_log_growth]) AS x
    FROM macro_changes
)
SELECT series_id, feature, count(x + y) AS n,
    CASE WHEN n >= 12
        AND stddev_samp(x) FILTER (y IS NOT NULL) >= 1e-9
        AND stddev_samp(y) FILTER (x IS NOT NULL) >= 1e-9
    THEN corr(x, y) END AS correlation
FROM readings
LEFT JOIN (SELECT month_end, monthly_return AS y FROM monthly_returns WHERE symbol = 'SPY')
    USING (month_end)
GROUP BY series_id, feature
