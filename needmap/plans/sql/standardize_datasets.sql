SELECT min(row_id) AS row_id, dataset, area, ref_year, reading, category
FROM current_lines
WHERE area IS NOT NULL
GROUP BY ALL
