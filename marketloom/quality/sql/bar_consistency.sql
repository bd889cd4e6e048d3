-- uses: current_bars
WITH verdicts AS (
    SELECT source, symbol, price_date,
        list_count([open, high, low, close, adjusted_close, volume]) < 6 AS missing_field,
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adjusted_close <= 0 AS not_positive,
        high < low AS high_below_low,
        open > high OR close > high OR open < low OR close < low AS outside_range,
        volume < 0 AS negative_volume
    FROM current_bars
)
SELECT source, symbol, price_date, rule_name
FROM (
    UNPIVOT verdicts ON COLUMNS(* EXCLUDE (source, symbol, price_date))
    INTO NAME rule_name VALUE broken
)
WHERE broken
