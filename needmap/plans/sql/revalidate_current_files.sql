SELECT office_id, m.dataset, entry_id, file_path,
       CASE WHEN min(value_column) IS NULL THEN 'no_contract' WHEN count(rule_name) > 0 THEN 'failed' ELSE 'passed' END
           AS outcome,
       count(rule_name) AS n_rules_broken, string_agg(rule_name, ',' ORDER BY rule_name) AS broken_rules
FROM manifest_latest m
LEFT JOIN dataset_specs USING (dataset)
LEFT JOIN contract_violations USING (entry_id)
WHERE m.dataset <> 'boundaries'
GROUP BY office_id, m.dataset, entry_id, file_path
