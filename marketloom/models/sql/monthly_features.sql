-- uses: feature_rows
SELECT * FROM feature_rows WHERE target_next_month_return IS NOT NULL
