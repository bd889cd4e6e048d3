-- uses: macro_values, series_dimension
WITH periods AS (
    SELECT DISTINCT series_id, frequency,
        CASE frequency
            WHEN 'Annual' THEN year(observation_date)
            WHEN 'Quarterly' THEN 4 * year(observation_date) + quarter(observation_date)
            ELSE 12 * year(observation_date) + month(observation_date)
        END AS period
    FROM series_dimension LEFT JOIN macro_values USING (series_id)
)
SELECT series_id, frequency, coalesce(max(period) - min(period) + 1, 0) AS expected_periods,
    count(period) AS covered_periods, coalesce(max(gap), 0) AS longest_gap,
    covered_periods > 0 AND covered_periods = expected_periods AS complete
FROM (
    SELECT *, period - lag(period) OVER (PARTITION BY series_id ORDER BY period) - 1 AS gap
    FROM periods
)
GROUP BY series_id, frequency
