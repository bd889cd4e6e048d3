-- uses: current_bars, tiingo_responses
WITH stored AS (
    SELECT * EXCLUDE (source) FROM current_bars WHERE source = 'tiingo'
), batch AS (
    SELECT symbol, price_date, open, high, low, close, adjusted_close, volume,
        requested_at AS ingested_at
    FROM (SELECT *, unnest(figures, recursive := true) FROM tiingo_responses WHERE good)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, price_date ORDER BY requested_at DESC, request_id DESC, place DESC
    ) = 1
), changes AS (
    SELECT b.*, CASE WHEN s.symbol IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM batch b LEFT JOIN stored s ON s.symbol = b.symbol AND s.price_date = b.price_date
    WHERE s.symbol IS NULL OR (
        (s.ingested_at IS NULL OR s.ingested_at <= b.ingested_at)
        AND [s.open, s.high, s.low, s.close, s.adjusted_close, s.volume]
            IS DISTINCT FROM [b.open, b.high, b.low, b.close, b.adjusted_close, b.volume]
    )
)
SELECT * FROM changes
UNION ALL
SELECT *, 'keep' FROM stored ANTI JOIN changes USING (symbol, price_date)
