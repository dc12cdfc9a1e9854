-- The areas that each office's newest poverty cube lists.
WITH newest AS (
    SELECT * FROM parsed_replies
    WHERE endpoint = 'data' AND dataset = 'poverty'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY office_id)
), members AS (
    SELECT office_id, response_id, unnest(reply -> '$.vervar[*]') AS member FROM newest WHERE outcome = 'accepted'
), letters AS (
    SELECT office_id, response_id, TRY_CAST(member ->> 'val' AS BIGINT) AS local_code,
           string_split(regexp_replace(member ->> 'label', '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '') AS chars
    FROM members
    WHERE json_type(member -> 'val') IN ('BIGINT', 'UBIGINT') AND json_type(member -> 'label') = 'VARCHAR'
)
SELECT DISTINCT office_id, local_code, array_to_string(list_transform(chars, lambda c, i:
           CASE WHEN i > 1 AND regexp_matches(chars[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(c) ELSE upper(c) END
       ), '') AS area, response_id
FROM letters
WHERE local_code <> 9999 AND array_to_string(chars, '') <> ''
