-- uses: current_bars
SELECT symbol, price_date, source, open, high, low, close, adjusted_close, volume
FROM current_bars
WHERE adjusted_close > 0
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY source != 'yahoo') = 1
