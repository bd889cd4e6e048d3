-- uses: current_forecasts
SELECT specification, model, month_end, count(*) AS n,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM current_forecasts
GROUP BY ALL
