-- uses: raw_rows, listed_entities
SELECT source, entity, count(*) AS row_count, count(DISTINCT full_date) AS date_count,
    min(full_date) AS first_date, max(full_date) AS last_date
FROM raw_rows ANTI JOIN listed_entities USING (source, entity)
WHERE entity IS NOT NULL
GROUP BY ALL
