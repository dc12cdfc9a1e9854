-- The resolved lines of current files.
SELECT * FROM resolved_lines WHERE entry_id IN (SELECT entry_id FROM manifest_latest)
