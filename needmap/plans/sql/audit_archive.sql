SELECT entry_id, problem, office_id, dataset, file_path, is_current, logged_rows, n_lines
FROM (
    SELECT entry_id, m.office_id, m.dataset, m.file_path, m.logged_rows, coalesce(f.n_lines, 0) AS n_lines,
        coalesce(m.entry_id = max(m.entry_id) OVER series, false) AS is_current,
        unnest(CASE WHEN m.entry_id IS NULL THEN ['unlogged'] ELSE [
            if(m.sha256 IS NULL, 'no_checksum', NULL),
            if(s.value_column IS NOT NULL AND m.logged_rows IS DISTINCT FROM coalesce(f.n_lines, 0), 'row_count', NULL),
            if(f.datasets != [m.dataset], 'wrong_dataset', NULL),
            if(f.last_year::VARCHAR != m.dataset_version, 'wrong_version', NULL),
            if(m.entry_id = max(m.entry_id) OVER series AND m.fetched_at < max(m.fetched_at) OVER series,
                'stale_current', NULL)
        ] END) AS problem
    FROM manifest_entries m
    FULL JOIN (
        SELECT entry_id, count(*) AS n_lines, list(DISTINCT dataset) AS datasets, max(ref_year) AS last_year
        FROM indicator_rows GROUP BY entry_id
    ) f USING (entry_id)
    LEFT JOIN dataset_specs s ON s.dataset = m.dataset
    WINDOW series AS (PARTITION BY m.office_id, m.dataset)
)
WHERE problem IS NOT NULL
