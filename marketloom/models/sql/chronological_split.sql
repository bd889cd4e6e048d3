-- uses: monthly_features
SELECT symbol, month_end,
    (row_number() OVER (PARTITION BY symbol ORDER BY month_end))::INT AS row_no,
    CASE WHEN 5 * row_no <= 4 * count(*) OVER (PARTITION BY symbol) THEN 'train' ELSE 'test' END
        AS split
FROM monthly_features
