-- The area that each trimmed, case-folded spelling stands for.
SELECT replace(lower(regexp_replace(variant, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), 'ß', 'ss')
           AS name_key,
       arg_max(area, area_code) AS area, max(area_code) AS area_code
FROM build_name_lookup
GROUP BY 1
