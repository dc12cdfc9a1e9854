SELECT c.sheet_id, c.row_no, c.col_no, h.cell_text AS area_name, ref_year,
       (CASE WHEN abs(c.number) % 0.0002 = 0.00005 THEN c.number - c.number % 0.0001 ELSE round(c.number, 4) END)
           ::VARCHAR::DOUBLE AS stunting_rate,
       k.cell_text AS stunting_category,
       count(h.cell_text) OVER (PARTITION BY c.sheet_id, h.cell_text) > 1 AS ambiguous
FROM sheet_numbers c
JOIN sheet_layouts USING (sheet_id)
LEFT JOIN sheet_cells h ON h.sheet_id = c.sheet_id AND h.row_no = header_row AND h.col_no = c.col_no
LEFT JOIN sheet_cells k ON k.sheet_id = c.sheet_id AND k.row_no = c.row_no AND k.col_no = 2
WHERE ref_year IS NOT NULL AND c.row_no > header_row AND c.col_no >= 3 AND c.number IS NOT NULL
