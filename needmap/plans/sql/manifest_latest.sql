SELECT * FROM manifest_entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY office_id, dataset)
