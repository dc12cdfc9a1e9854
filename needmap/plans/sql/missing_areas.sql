SELECT unnest((SELECT list(dataset) FROM dataset_specs WHERE value_column IS NOT NULL)) AS dataset, area
FROM build_name_lookup
EXCEPT
SELECT dataset, area FROM standardize_datasets
