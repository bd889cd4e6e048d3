-- uses: vendor_reconciliation
SELECT symbol, count(*) AS common_days, median(gap) AS median_gap, max(gap) AS max_gap,
    CASE WHEN stddev_samp(x) >= 1e-12 AND stddev_samp(y) >= 1e-12 THEN corr(x, y) END
        AS return_correlation
FROM (
    SELECT symbol, abs(difference)::DOUBLE / yahoo_price::DOUBLE AS gap,
        yahoo_price::DOUBLE / lag(yahoo_price::DOUBLE) OVER days - 1 AS x,
        tiingo_price::DOUBLE / lag(tiingo_price::DOUBLE) OVER days - 1 AS y
    FROM vendor_reconciliation
    WHERE yahoo_price > 0 AND tiingo_price > 0
    WINDOW days AS (PARTITION BY symbol ORDER BY price_date)
)
GROUP BY symbol
