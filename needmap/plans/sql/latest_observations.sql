SELECT dataset, area, row_id, ref_year, reading, category
FROM standardize_datasets
WHERE ref_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, area ORDER BY ref_year DESC, row_id) = 1
