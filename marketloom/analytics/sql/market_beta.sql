-- uses: daily_returns
SELECT symbol, year(price_date)::INT AS year, count(*) AS n,
    CASE WHEN stddev_samp(x) >= 1e-12 THEN regr_slope(y, x) END AS beta,
    CASE WHEN stddev_samp(x) >= 1e-12 THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN stddev_samp(x) >= 1e-12 AND stddev_samp(y) >= 1e-12 THEN corr(y, x) END
        AS correlation
FROM (SELECT symbol, price_date, daily_return AS y FROM daily_returns)
JOIN (SELECT price_date, daily_return AS x FROM daily_returns WHERE symbol = 'SPY')
    USING (price_date)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY 1, 2
HAVING n >= 20
