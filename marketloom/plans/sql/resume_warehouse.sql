-- uses: refreshed_rows
SELECT source, year(full_date)::INT AS year,
    count(*) AS row_count, count(DISTINCT entity) AS key_count, sum(value) AS value_sum
FROM refreshed_rows
WHERE in_force AND listed
GROUP BY ALL
