-- uses: raw_prices
SELECT source, ingested_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (symbol IS NULL OR price_date IS NULL) AS null_key_rows,
    count(*) FILTER (adjusted_close <= 0) AS not_positive_rows,
    count(*) FILTER (price_date < ingested_at::DATE - 3) AS late_rows,
    null_key_rows = 0 AND not_positive_rows = 0 AS passed
FROM raw_prices
WHERE ingested_at IS NOT NULL
GROUP BY 1, 2
