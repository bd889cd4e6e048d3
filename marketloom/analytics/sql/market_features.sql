-- uses: monthly_returns, daily_returns
SELECT symbol, month_end, monthly_return AS asset_return, asset_volatility, vix
FROM monthly_returns
LEFT JOIN (
    SELECT symbol, last_day(price_date) AS month_end,
        stddev_samp(daily_return) * sqrt(21) AS asset_volatility
    FROM daily_returns
    GROUP BY ALL
) USING (symbol, month_end)
LEFT JOIN (
    SELECT month_end, price::DOUBLE AS vix FROM monthly_returns WHERE symbol = '^VIX'
) USING (month_end)
WHERE symbol != '^VIX'
