-- uses: daily_returns
SELECT symbol, price_date,
    count(daily_return) OVER recent AS n_returns,
    stddev_samp(daily_return) OVER recent * sqrt(21) AS volatility
FROM daily_returns
WINDOW recent AS (PARTITION BY symbol ORDER BY price_date ROWS 20 PRECEDING)
