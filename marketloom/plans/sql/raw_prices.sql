-- Both vendors' raw rows, tagged by source.
SELECT 'yahoo' AS source, * FROM yahoo_prices
UNION ALL
SELECT 'tiingo', * FROM tiingo_prices
