SELECT area, component, s AS socioeconomic_vulnerability, e AS education_access, score,
       CASE WHEN s + e IS NOT NULL THEN 'full'
            ELSE 'partial: ' || concat_ws(', ', CASE WHEN s IS NULL THEN 'socioeconomic_vulnerability' END,
                                          CASE WHEN e IS NULL THEN 'education_access' END) || ' unavailable'
       END AS data_completeness
FROM component_scores
WHERE fit = 'pca'
