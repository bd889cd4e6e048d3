-- uses: current_forecasts
SELECT study_id, symbol, specification, model, count(*) AS n,
    count(*) FILTER (held) AS held_months,
    count(*) FILTER (held != held_before) AS trades,
    arg_max(wealth, month_end) - 1 AS strategy_return,
    product(greatest(1 + actual_return, 0)) - 1 AS hold_return,
    min(wealth / peak) - 1 AS max_drawdown
FROM (
    SELECT *, greatest(1, max(wealth) OVER (
        PARTITION BY study_id, symbol, specification, model ORDER BY month_end
    )) AS peak
    FROM (
        SELECT *, prediction > 0 AS held,
            lag(prediction > 0, 1, false) OVER so_far AS held_before,
            product(IF(prediction > 0, greatest(1 + actual_return, 0), 1)) OVER so_far AS wealth
        FROM current_forecasts
        WINDOW so_far AS (PARTITION BY study_id, symbol, specification, model ORDER BY month_end)
    )
)
GROUP BY study_id, symbol, specification, model
