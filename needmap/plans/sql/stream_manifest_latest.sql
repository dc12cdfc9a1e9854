SELECT office_id, dataset, entry_id, dataset_version, file_path, fetched_at, sha256, validation_status, n_entries
FROM manifest_latest
JOIN (SELECT office_id, dataset, count(*) AS n_entries FROM manifest_entries GROUP BY ALL) USING (office_id, dataset)
