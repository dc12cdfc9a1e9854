WITH counted AS (
    SELECT dataset, count(row_id) AS rows_in, count(row_id) - count(area) AS rows_unknown,
           count(DISTINCT area) AS n_present,
           list_sort(list(DISTINCT ref_year) FILTER (area IS NOT NULL AND ref_year IS NOT NULL)) AS years
    FROM dataset_specs
    LEFT JOIN current_lines USING (dataset)
    WHERE value_column IS NOT NULL
    GROUP BY ALL
), cleaned AS (
    SELECT *, (SELECT count(*) FROM standardize_datasets s WHERE s.dataset = counted.dataset) AS rows_out FROM counted
)
SELECT dataset, rows_in, rows_unknown, rows_in - rows_unknown - rows_out AS rows_duplicate, rows_out,
       (SELECT count(*) FROM conflicting_keys k WHERE k.dataset = cleaned.dataset) AS n_conflicts, n_present,
       (SELECT count(DISTINCT area) FROM build_name_lookup) - n_present AS n_missing,
       coalesce(array_to_string(years, ','), '') AS years_present
FROM cleaned
