SELECT DISTINCT office_id, (v ->> 'var_id')::BIGINT AS var_id, (v ->> 'sub_id')::BIGINT AS sub_id,
       v ->> 'sub_name' AS sub_name, v ->> 'unit' AS unit, v ->> 'title' AS title
FROM (SELECT office_id, unnest(reply -> '$.data[1][*]') AS v
      FROM parsed_replies
      WHERE endpoint = 'catalog' AND outcome = 'accepted')
WHERE json_type(v) = 'OBJECT'
