-- uses: current_bars
SELECT *, count(*) AS copies,
    CASE WHEN symbol IS NULL OR price_date IS NULL THEN 'missing key' ELSE 'superseded' END
        AS reason
FROM (FROM raw_prices EXCEPT ALL FROM current_bars)
GROUP BY ALL
