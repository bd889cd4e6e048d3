-- The latest usable entry of each forecast.
SELECT *, prediction - actual_return AS miss
FROM forecast_log
WHERE isfinite(actual_return) AND isfinite(prediction)
QUALIFY row_number() OVER (
    PARTITION BY study_id, symbol, specification, model, month_end
    ORDER BY logged_at DESC, prediction DESC, actual_return DESC
) = 1
