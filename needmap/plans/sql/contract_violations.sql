WITH assessed AS (
    SELECT entry_id, m.dataset,
           CASE WHEN count(row_id) = 0 THEN 0 END::BIGINT AS empty,
           CASE WHEN count(DISTINCT area_name) < min(min_areas) THEN count(DISTINCT area_name) END AS too_few_areas,
           CASE WHEN count(DISTINCT area_name) > min(max_areas) THEN count(DISTINCT area_name) END AS too_many_areas,
           nullif(count(*) FILTER (ref_year < min_year), 0) AS year_below,
           nullif(count(*) FILTER (ref_year > max_year), 0) AS year_above,
           nullif(count(*) FILTER (reading < min_value), 0) AS value_below,
           nullif(count(*) FILTER (reading > max_value), 0) AS value_above,
           nullif(count(*) FILTER (reading IS NULL AND NOT regexp_full_match(raw_value, '[\s\v\x{85}\p{Z}]*')), 0)
               AS non_numeric
    FROM manifest_entries m
    JOIN dataset_specs USING (dataset)
    LEFT JOIN typed_lines USING (entry_id)
    WHERE value_column IS NOT NULL
    GROUP BY entry_id, m.dataset
)
SELECT entry_id, rule_name, dataset, observed
FROM (UNPIVOT assessed ON COLUMNS(* EXCLUDE (entry_id, dataset)) INTO NAME rule_name VALUE observed)
