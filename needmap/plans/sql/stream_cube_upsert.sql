SELECT c.office_id, c.dataset, area_name, ref_year, reading, response_id, fetched_at
FROM decode_stat_cubes c
JOIN parsed_replies USING (response_id)
WHERE area_name IS NOT NULL AND ref_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.office_id, c.dataset, area_name, ref_year
                           ORDER BY fetched_at DESC, response_id DESC, area_no, period_id) = 1
