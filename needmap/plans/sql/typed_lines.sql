-- All raw lines with their reading as a number.
SELECT *, TRY_CAST(regexp_extract(raw_value, '^[\s\v\x{85}\p{Z}]*([+-]?[0-9]+(\.[0-9]+)?)[\s\v\x{85}\p{Z}]*$', 1)
                   AS DOUBLE) AS reading
FROM indicator_rows
