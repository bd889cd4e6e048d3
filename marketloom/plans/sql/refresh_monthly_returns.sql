-- uses: monthly_returns
WITH old_days AS (
    SELECT symbol, price_date, adjusted_close AS price
    FROM yahoo_prices
    WHERE symbol IS NOT NULL AND price_date IS NOT NULL AND (
        ingested_at IS NULL
        OR ingested_at <= (SELECT max(ingested_at) - INTERVAL 90 DAYS FROM yahoo_prices)
    )
    QUALIFY price IS NOT NULL AND row_number() OVER (
        PARTITION BY symbol, price_date ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST
    ) = 1
), old_calendar AS (
    SELECT symbol, last_day(unnest(generate_series(
        date_trunc('month', min(price_date)), max(price_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM old_days
    GROUP BY symbol
), old_months AS (
    SELECT c.symbol, month_end, arg_max(price, price_date) AS price
    FROM old_calendar c
    LEFT JOIN old_days d ON d.symbol = c.symbol AND last_day(price_date) = month_end
    GROUP BY ALL
), compared AS (
    SELECT symbol, month_end, n.price, n.monthly_return,
        o.symbol IS NOT NULL AS in_old, n.symbol IS NOT NULL AS in_new,
        o.price IS DISTINCT FROM n.price AS repriced
    FROM old_months o FULL JOIN monthly_returns n USING (symbol, month_end)
)
SELECT c.symbol, c.month_end,
    CASE WHEN NOT c.in_old THEN 'insert' WHEN NOT c.in_new THEN 'delete' ELSE 'update' END
        AS action,
    c.price, c.monthly_return
FROM compared c
LEFT JOIN compared p
    ON p.symbol = c.symbol AND p.month_end = last_day(c.month_end - INTERVAL 1 MONTH)
WHERE NOT c.in_old OR NOT c.in_new OR c.repriced OR p.repriced
