SELECT row_id, entry_id, dataset, area, ref_year, raw_value, category FROM current_lines WHERE area IS NOT NULL
