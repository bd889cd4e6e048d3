-- uses: raw_rows
SELECT source, entity, full_date, count(*) AS row_count, count(DISTINCT content) AS version_count
FROM raw_rows
WHERE entity IS NOT NULL AND full_date IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
