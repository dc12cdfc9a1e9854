-- All cells, with the number that they hold.
SELECT * EXCLUDE (office_id),
       TRY_CAST(regexp_extract(cell_text, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9]+(\.[0-9]+)?)[\s\v\x{85}\p{Z}]*$', 1)
                AS DECIMAL(38, 20)) AS number
FROM sheet_cells
