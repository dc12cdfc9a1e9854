SELECT export_id, office_id, dataset, file_name, sha256(file_text) AS sha256, strlen(file_text) AS file_size_bytes
FROM export_files
