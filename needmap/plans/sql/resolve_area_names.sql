SELECT area_name, count(*) AS n_rows, area IS NOT NULL AS is_known, area, area_code
FROM resolved_lines
WHERE area_name IS NOT NULL
GROUP BY ALL
