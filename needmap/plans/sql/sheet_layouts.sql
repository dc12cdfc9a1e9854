-- Each sheet's office, header row and year.
WITH headers AS (
    SELECT sheet_id, min(office_id) AS office_id,
           min(row_no) FILTER (col_no = 1 AND cell_text ILIKE '%tahun%') AS header_row
    FROM sheet_cells
    GROUP BY ALL
)
SELECT headers.*, TRY_CAST(trunc(arg_min(number, row_no) FILTER (col_no = 1 AND row_no > header_row)) AS INTEGER)
                      AS ref_year
FROM headers
JOIN sheet_numbers USING (sheet_id)
GROUP BY ALL
