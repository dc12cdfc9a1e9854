WITH expected AS (
    SELECT DISTINCT office_id, unnest((SELECT list(dataset) FROM dataset_specs)) AS dataset FROM manifest_entries
)
SELECT office_id, dataset, display_name, coalesce(unit, 'n/a') AS unit, entry_id IS NOT NULL AS is_fetched,
       coalesce(m.source_name, s.source_name) AS source_name,
       coalesce(dataset_version, 'not yet fetched') AS dataset_version, file_path, fetched_at, logged_rows,
       file_size_bytes, sha256, validation_status,
       CASE WHEN required_columns IS NULL THEN '(no contract found)'
            ELSE coalesce(array_to_string(required_columns, ', '), '') END AS required_columns
FROM expected
JOIN dataset_specs s USING (dataset)
LEFT JOIN manifest_latest m USING (office_id, dataset)
