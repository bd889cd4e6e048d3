-- uses: current_bars
SELECT * EXCLUDE (ingested_at) FROM current_bars
