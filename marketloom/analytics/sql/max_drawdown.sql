-- uses: closing_prices
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY price_date) AS peak,
        price::DOUBLE / peak::DOUBLE - 1 AS drawdown
    FROM closing_prices
    WHERE price > 0
), troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown, price_date) = 1
)
SELECT t.symbol, t.drawdown AS max_drawdown,
    min(f.price_date) FILTER (t.drawdown < 0 AND f.peak = t.peak) AS peak_date,
    CASE WHEN t.drawdown < 0 THEN t.price_date END AS trough_date,
    min(f.price_date) FILTER (t.drawdown < 0 AND f.price_date > t.price_date AND f.price >= t.peak)
        AS recovery_date
FROM troughs t JOIN falls f USING (symbol)
GROUP BY ALL
