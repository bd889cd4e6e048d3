-- uses: current_bars
SELECT symbol, price_date, lag(price_date) OVER days AS previous_date, factor,
    factor / lag(factor) OVER days AS factor_ratio
FROM (
    SELECT *, adjusted_close::DOUBLE / close::DOUBLE AS factor
    FROM current_bars
    WHERE source = 'yahoo' AND close > 0 AND adjusted_close > 0
)
WINDOW days AS (PARTITION BY symbol ORDER BY price_date)
QUALIFY abs(factor_ratio - 1) > 0.001
