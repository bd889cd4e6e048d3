-- uses: current_forecasts
SELECT study_id, symbol, specification, count(*) AS n, avg(gap) AS mean_gap,
    CASE WHEN stddev_samp(gap) >= 1e-12 THEN mean_gap * sqrt(n) / stddev_samp(gap) END
        AS t_statistic
FROM (
    SELECT study_id, symbol, specification, a.miss * a.miss - b.miss * b.miss AS gap
    FROM current_forecasts a
    JOIN current_forecasts b USING (study_id, symbol, specification, month_end)
    WHERE a.model = 'Neural network' AND b.model = 'Ridge regression'
)
GROUP BY study_id, symbol, specification
