-- uses: raw_prices
WITH quotes AS (
    SELECT DISTINCT source, symbol, price_date, close::DECIMAL(38, 6) AS close, ingested_at
    FROM raw_prices
    WHERE close IS NOT NULL
)
SELECT symbol, price_date, count(*) AS pairs,
    count(*) FILTER (1000 * abs(y.close - t.close) > abs(y.close)) AS mismatches,
    max(abs(y.close - t.close)) AS max_difference
FROM quotes y JOIN quotes t USING (symbol, price_date)
WHERE y.source = 'yahoo' AND t.source = 'tiingo'
    AND t.ingested_at >= y.ingested_at - INTERVAL 12 HOURS
    AND t.ingested_at <= y.ingested_at + INTERVAL 12 HOURS
GROUP BY ALL
