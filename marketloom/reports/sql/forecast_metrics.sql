-- uses: current_forecasts
SELECT study_id, symbol, specification, model, count(*) AS n,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    CASE WHEN n = 1 THEN NULL
        WHEN count(DISTINCT actual_return) > 1
            THEN 1 - sum(miss * miss) / (n * var_pop(actual_return))
        WHEN sum(miss * miss) = 0 THEN 1
        ELSE 0 END AS r2
FROM current_forecasts
GROUP BY study_id, symbol, specification, model
