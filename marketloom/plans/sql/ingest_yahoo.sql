-- uses: yahoo_responses
SELECT * FROM yahoo_prices ANTI JOIN (FROM yahoo_responses WHERE loaded) USING (symbol)
UNION ALL
SELECT symbol, unnest(figures, recursive := true), requested_at FROM yahoo_responses WHERE loaded
