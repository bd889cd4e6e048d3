-- uses: tiingo_responses
SELECT * FROM tiingo_prices ANTI JOIN (FROM tiingo_responses WHERE loaded) USING (symbol)
UNION ALL
SELECT * EXCLUDE (place)
FROM (
    SELECT symbol, unnest(figures, recursive := true), requested_at
    FROM tiingo_responses
    WHERE loaded
)
