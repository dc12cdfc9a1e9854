-- Every known spelling of each listed area.
WITH letters AS (
    SELECT area_code,
           string_split(regexp_replace(raw_name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '') AS chars
    FROM area_list
    WHERE NOT is_total
), named AS (
    SELECT area_code, array_to_string(list_transform(chars, lambda c, i:
        CASE WHEN i > 1 AND regexp_matches(chars[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(c) ELSE upper(c) END
    ), '') AS area
    FROM letters
), spellings AS (
    SELECT area_code, area AS variant, area FROM named
    UNION SELECT area_code, regexp_replace(area, '[ .]', '', 'g'), area FROM named
    UNION SELECT area_code, alias_name, area FROM named JOIN area_aliases USING (area)
)
SELECT * FROM spellings WHERE area <> '' AND (variant = area OR lower(variant) <> lower(area))
