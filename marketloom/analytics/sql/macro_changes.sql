-- uses: macro_monthly_filled
SELECT *,
    lag(level) OVER months AS lag_level,
    lag(difference) OVER months AS lag_difference,
    lag(log_growth) OVER months AS lag_log_growth
FROM (
    SELECT series_id, month_end, level,
        level::DECIMAL(38, 6) - lag(level) OVER months AS difference,
        logarithm - lag(logarithm) OVER months AS log_growth
    FROM (SELECT *, ln(CASE WHEN level > 0 THEN level END) AS logarithm FROM macro_monthly_filled)
    WINDOW months AS (PARTITION BY series_id ORDER BY month_end)
)
WINDOW months AS (PARTITION BY series_id ORDER BY month_end)
