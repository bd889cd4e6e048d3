-- uses: chronological_split
WITH readings AS (
    SELECT symbol, month_end, split, feature, reading
    FROM (
        UNPIVOT monthly_features
        ON COLUMNS(* EXCLUDE (symbol, month_end, target_next_month_return))
        INTO NAME feature VALUE reading
    )
    JOIN chronological_split USING (symbol, month_end)
), scaling AS (
    SELECT symbol, feature, favg(reading) AS center,
        CASE WHEN stddev_pop(reading) < 1e-9 THEN 1 ELSE stddev_pop(reading) END AS scale
    FROM readings
    WHERE split = 'train'
    GROUP BY symbol, feature
)
SELECT symbol, month_end, feature, split, center, scale, (reading - center) / scale AS z
FROM readings JOIN scaling USING (symbol, feature)
