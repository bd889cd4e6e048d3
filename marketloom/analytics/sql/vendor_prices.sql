-- Each vendor's current adjusted closes.
-- uses: current_bars
SELECT source, symbol, price_date, adjusted_close AS price
FROM current_bars
WHERE adjusted_close IS NOT NULL
