SELECT dataset, area, ref_year, count(*) AS n_variants, min(reading) AS min_reading, max(reading) AS max_reading,
       min(row_id) AS first_row_id
FROM standardize_datasets
WHERE ref_year IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
