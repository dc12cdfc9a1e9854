WITH earlier AS (
    SELECT * FROM resolved_lines
    WHERE area IS NOT NULL AND ref_year IS NOT NULL AND entry_id IN (
        SELECT max(entry_id) FROM manifest_entries
        WHERE fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        GROUP BY office_id, dataset)
    QUALIFY row_number() OVER (PARTITION BY dataset, area ORDER BY ref_year DESC, row_id) = 1
)
SELECT area, dataset,
       CASE WHEN o.ref_year IS NULL THEN 'added' WHEN n.ref_year IS NULL THEN 'removed' ELSE 'updated' END
           AS change_kind,
       o.ref_year AS old_year, n.ref_year AS new_year, o.reading AS old_reading, n.reading AS new_reading
FROM earlier o
FULL JOIN latest_observations n USING (area, dataset)
WHERE dataset IN ('poverty', 'ipm', 'population', 'education', 'expenditure', 'stunting')
  AND (o.ref_year IS DISTINCT FROM n.ref_year OR o.reading IS DISTINCT FROM n.reading
       OR dataset = 'stunting' AND o.category IS DISTINCT FROM n.category)
