-- The macro predictors, and whether each one's change is a difference rather than log growth.
SELECT *
FROM (
    VALUES ('FEDFUNDS', true), ('CPIAUCSL', false), ('UNRATE', true), ('GS10', true),
        ('INDPRO', false), ('PAYEMS', false), ('M2SL', false)
) AS predictors (series_id, is_rate)
