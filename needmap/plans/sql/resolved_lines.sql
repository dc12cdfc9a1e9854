-- All raw lines with the area that their name stands for, if any.
SELECT typed_lines.*, area, area_code
FROM typed_lines
LEFT JOIN name_keys
    ON name_key = replace(lower(regexp_replace(area_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')),
                          'ß', 'ss')
