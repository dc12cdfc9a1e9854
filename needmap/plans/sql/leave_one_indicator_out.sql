WITH shares AS (SELECT DISTINCT fit AS label, variance_explained FROM fitted_components)
SELECT label AS dropped_indicator, * EXCLUDE (test, label, top_n, variance_explained),
       CASE WHEN variance_explained IS NOT NULL THEN (SELECT variance_explained FROM shares WHERE label = 'pca') END
           AS explained_with,
       variance_explained AS explained_without
FROM rank_agreement
LEFT JOIN shares USING (label)
WHERE test = 'drop' AND top_n = 4
