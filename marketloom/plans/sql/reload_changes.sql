-- Series that are not reloaded are the same on both sides, and so give no row.
-- uses: current_observations, ingest_fred
WITH reloaded AS (
    SELECT *
    FROM ingest_fred
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, observation_date
        ORDER BY ingested_at DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
)
SELECT series_id, observation_date,
    CASE WHEN o.series_id IS NULL THEN 'added' WHEN n.series_id IS NULL THEN 'removed'
        ELSE 'revised' END AS change_type,
    o.value AS old_value, n.value AS new_value
FROM current_observations o FULL JOIN reloaded n USING (series_id, observation_date)
WHERE o.series_id IS NULL OR n.series_id IS NULL OR o.value IS DISTINCT FROM n.value
