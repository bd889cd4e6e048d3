-- uses: daily_returns
WITH medians AS (
    SELECT symbol, median(daily_return) AS median_return
    FROM daily_returns
    GROUP BY symbol
    HAVING count(daily_return) >= 20
), spreads AS (
    SELECT symbol, median_return, median(abs(daily_return - median_return)) AS spread
    FROM daily_returns JOIN medians USING (symbol)
    GROUP BY ALL
)
SELECT symbol, price_date, daily_return, median_return,
    (daily_return - median_return) / spread AS score
FROM daily_returns JOIN spreads USING (symbol)
WHERE spread >= 1e-12 AND abs(score) > 10
