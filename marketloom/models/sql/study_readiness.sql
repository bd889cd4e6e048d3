-- uses: market_features, macro_features, monthly_features, closing_prices, macro_values
SELECT symbol, count(outcome) AS months,
    count(*) FILTER (outcome = 'vix') AS no_vix,
    count(*) FILTER (outcome = 'macro') AS no_macro,
    count(*) FILTER (outcome = 'market') AS no_market,
    count(*) FILTER (outcome = 'target') AS no_target,
    count(*) FILTER (outcome = 'usable') AS usable,
    usable >= 2 AS ready,
    (
        SELECT string_agg(name, ',' ORDER BY place)
        FROM (
            VALUES (1, '^VIX'), (2, 'FEDFUNDS'), (3, 'CPIAUCSL'), (4, 'UNRATE'), (5, 'GS10'),
                (6, 'INDPRO'), (7, 'PAYEMS'), (8, 'M2SL')
        ) AS needed (place, name)
        WHERE IF(
            place = 1,
            name NOT IN (SELECT symbol FROM closing_prices),
            name NOT IN (SELECT series_id FROM macro_values)
        )
    ) AS absent_inputs
FROM (SELECT DISTINCT symbol FROM asset_listings WHERE symbol != '^VIX')
LEFT JOIN (
    SELECT symbol,
        CASE WHEN vix IS NULL THEN 'vix'
            WHEN month_end NOT IN (SELECT month_end FROM macro_features WHERE COLUMNS(*) IS NOT NULL)
                THEN 'macro'
            WHEN asset_return IS NULL OR asset_volatility IS NULL THEN 'market'
            WHEN studied THEN 'usable'
            ELSE 'target' END AS outcome
    FROM market_features
    LEFT JOIN (SELECT symbol, month_end, true AS studied FROM monthly_features)
        USING (symbol, month_end)
) USING (symbol)
GROUP BY symbol
