-- uses: monthly_returns
WITH listed AS (
    SELECT *
    FROM monthly_returns SEMI JOIN asset_listings USING (symbol)
    WHERE monthly_return IS NOT NULL AND symbol != '^VIX'
)
SELECT month_end, 'best' AS side,
    (row_number() OVER (PARTITION BY month_end ORDER BY monthly_return DESC, symbol))::INT
        AS rank_no,
    symbol, monthly_return
FROM listed
QUALIFY rank_no <= 10
UNION ALL
SELECT month_end, 'worst',
    (row_number() OVER (PARTITION BY month_end ORDER BY monthly_return, symbol))::INT AS rank_no,
    symbol, monthly_return
FROM listed
QUALIFY rank_no <= 10
