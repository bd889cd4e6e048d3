-- uses: current_forecasts
SELECT study_id, symbol, specification, model,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    min(month_end) AS first_month, max(month_end) AS last_month,
    min(least(min(actual_return), min(prediction))) OVER chart AS axis_min,
    max(greatest(max(actual_return), max(prediction))) OVER chart AS axis_max
FROM current_forecasts
WHERE model IN ('Ridge regression', 'Neural network')
GROUP BY study_id, symbol, specification, model
WINDOW chart AS (PARTITION BY study_id, symbol, specification)
