-- uses: current_forecasts
SELECT study_id, symbol, month_end AS date, max(actual_return) AS actual_return,
    max(ridge) FILTER (specification = 'Levels') AS levels_ridge_prediction,
    max(neural) FILTER (specification = 'Levels') AS levels_neural_prediction,
    max(ridge) FILTER (specification = 'Changes/Growth') AS changes_growth_ridge_prediction,
    max(neural) FILTER (specification = 'Changes/Growth') AS changes_growth_neural_prediction,
    max(ridge) FILTER (specification = 'Combined') AS combined_ridge_prediction,
    max(neural) FILTER (specification = 'Combined') AS combined_neural_prediction
FROM (
    SELECT *, CASE model WHEN 'Ridge regression' THEN prediction END AS ridge,
        CASE model WHEN 'Neural network' THEN prediction END AS neural
    FROM current_forecasts
    WHERE specification IN ('Levels', 'Changes/Growth', 'Combined')
        AND model IN ('Ridge regression', 'Neural network')
)
GROUP BY ALL
