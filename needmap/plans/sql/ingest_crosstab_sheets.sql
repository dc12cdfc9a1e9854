SELECT sheet_id, office_id,
       CASE WHEN header_row IS NULL THEN 'no_header'
            WHEN l.ref_year IS NULL THEN 'no_year'
            WHEN bool_or(ambiguous) THEN 'ambiguous_area'
            WHEN count(area) < count(row_no) THEN 'unknown_area'
            WHEN count(row_no) = 0 OR count(DISTINCT area) NOT BETWEEN min(min_areas) AND min(max_areas)
                 OR bool_or(l.ref_year NOT BETWEEN min_year AND max_year
                            OR stunting_rate NOT BETWEEN min_value AND max_value) THEN 'contract_failed'
            ELSE 'success' END AS outcome,
       count(row_no) AS n_rows, count(DISTINCT area) AS n_areas,
       CASE WHEN outcome = 'success' THEN l.ref_year::VARCHAR END AS dataset_version
FROM sheet_layouts l
LEFT JOIN unpivot_crosstabs USING (sheet_id)
LEFT JOIN name_keys
    ON name_key = replace(lower(regexp_replace(area_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')),
                          'ß', 'ss')
LEFT JOIN dataset_specs ON dataset = 'stunting'
GROUP BY sheet_id, office_id, header_row, l.ref_year
