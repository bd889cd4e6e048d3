-- uses: forecast_metrics
SELECT study_id, symbol, specification, position,
    max(rmse) FILTER (model = 'Ridge regression') AS ridge_rmse,
    max(rmse) FILTER (model = 'Neural network') AS neural_rmse,
    max(r2) FILTER (model = 'Ridge regression') AS ridge_r2,
    max(r2) FILTER (model = 'Neural network') AS neural_r2
FROM (
    SELECT DISTINCT study_id, symbol,
        unnest(['Levels', 'Changes/Growth', 'Combined']) AS specification,
        unnest([1, 2, 3]) AS position
    FROM forecast_metrics
)
LEFT JOIN forecast_metrics USING (study_id, symbol, specification)
GROUP BY ALL
ORDER BY study_id, symbol, position
