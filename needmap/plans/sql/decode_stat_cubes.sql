WITH cubes AS (
    SELECT * FROM parsed_replies JOIN dataset_specs USING (dataset) WHERE endpoint = 'data' AND outcome = 'accepted'
), areas AS (
    SELECT response_id, office_id, dataset, table_id, turvar, turtahun, top_level_only,
           unnest(reply -> '$.vervar[*]') AS area, generate_subscripts(reply -> '$.vervar[*]', 1) AS area_no
    FROM cubes
), periods AS (
    SELECT response_id, (period ->> 'val')::BIGINT AS period_id, arg_max_null(period ->> 'label', place) AS label
    FROM (SELECT response_id, unnest(reply -> '$.tahun[*]') AS period,
                 generate_subscripts(reply -> '$.tahun[*]', 1) AS place FROM cubes)
    GROUP BY ALL
), contents AS (
    SELECT response_id, unnest(json_keys(reply, '$.datacontent')) AS cell_key,
           unnest(reply -> '$.datacontent.*') AS cell
    FROM cubes
), wanted AS (
    SELECT *, (area ->> 'val') || table_id || turvar || period_id || turtahun AS cell_key
    FROM areas
    JOIN periods USING (response_id)
    WHERE NOT top_level_only OR (area ->> 'val')::BIGINT % 100 = 0
)
SELECT response_id, area_no::INTEGER AS area_no, period_id, office_id, dataset,
       regexp_replace(regexp_replace(area ->> 'label', '</?b>', '', 'g'),
                      '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
           AS area_name,
       TRY_CAST(regexp_extract(label, '^[0-9]+$') AS INTEGER) AS ref_year,
       CASE WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN cell::DOUBLE END AS reading,
       coalesce(json_type(cell) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false) AS non_numeric
FROM wanted
JOIN contents USING (response_id, cell_key)
