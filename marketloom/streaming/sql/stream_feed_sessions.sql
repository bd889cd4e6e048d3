WITH deliveries AS (
    SELECT symbol, ingested_at,
        ingested_at - INTERVAL 120 HOURS
            > lag(ingested_at) OVER (PARTITION BY symbol ORDER BY ingested_at) AS opens
    FROM yahoo_prices
    WHERE symbol IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT symbol, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    count(*) AS row_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ingested_at) AS session
    FROM deliveries
)
GROUP BY symbol, session
