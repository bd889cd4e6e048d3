-- uses: current_bars
SELECT symbol, last_day(price_date) AS month_end, count(*) AS trading_days,
    arg_min(open, price_date) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, price_date) AS close, arg_max(adjusted_close, price_date) AS adjusted_close,
    sum(volume)::DECIMAL(38, 0) AS volume
FROM current_bars
WHERE source = 'yahoo'
GROUP BY ALL
