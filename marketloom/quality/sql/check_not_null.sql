WITH filled AS (
    SELECT 'yahoo_prices' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM yahoo_prices
    UNION ALL BY NAME
    SELECT 'tiingo_prices' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM tiingo_prices
    UNION ALL BY NAME
    SELECT 'fred_observations' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fred_observations
)
SELECT table_name, column_name, row_count, row_count - n AS null_count,
    column_name IN ('symbol', 'price_date', 'series_id', 'observation_date') AS required,
    NOT (required AND null_count > 0) AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE n)
