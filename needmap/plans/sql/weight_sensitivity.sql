SELECT label AS scenario, 0.5 + TRY_CAST(rtrim(label, '%') AS DOUBLE) / 100 AS socioeconomic_weight,
       * EXCLUDE (test, label, top_n)
FROM rank_agreement
WHERE test = 'scenario' AND label <> 'pca' AND top_n = 4
