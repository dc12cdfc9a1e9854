-- Every area's score under the benchmark and under each single socioeconomic indicator.
SELECT 'pca' AS index_method, area, score, data_completeness = 'full' AS is_full FROM index_pca
UNION ALL
SELECT indicator, area, coalesce((scaled + education_access) / 2, scaled, education_access),
       scaled + education_access IS NOT NULL
FROM scale_indicators
JOIN index_single USING (area)
WHERE indicator <> 'participation_rate'
