SELECT row_id, entry_id, office_id, manifest_latest.dataset, file_path, nullif(area_name, '') AS area_name, ref_year,
       reading, nullif(category, '') AS category
FROM typed_lines
JOIN manifest_latest USING (entry_id)
