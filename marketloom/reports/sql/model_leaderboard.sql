-- uses: forecast_metrics
SELECT specification, model, count(*) AS contests, count(*) FILTER (rmse <= best + 1e-12) AS wins,
    avg(rmse) AS mean_rmse, median(r2) AS median_r2, count(*) FILTER (r2 > 1e-9) AS positive_r2
FROM (SELECT *, min(rmse) OVER (PARTITION BY study_id, symbol) AS best FROM forecast_metrics)
GROUP BY specification, model
