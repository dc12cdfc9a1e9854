-- The dated clean observations of the two index inputs, with out-of-range readings as null.
SELECT row_id, dataset, area, ref_year,
       CASE WHEN if(dataset = 'education', reading BETWEEN 0 AND 100, reading BETWEEN 1 AND 5e7) THEN reading END AS x
FROM standardize_datasets
WHERE dataset IN ('expenditure', 'education') AND ref_year IS NOT NULL
