-- The months that have every feature, with the target where there is one.
-- uses: market_features, macro_features
WITH matched AS (
    SELECT *
    FROM market_features JOIN macro_features USING (month_end)
    SEMI JOIN asset_listings USING (symbol)
)
SELECT m.*, n.asset_return AS target_next_month_return
FROM (FROM matched WHERE COLUMNS(*) IS NOT NULL) m
LEFT JOIN matched n ON n.symbol = m.symbol AND n.month_end = last_day(m.month_end + 1)
