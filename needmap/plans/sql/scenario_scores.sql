-- The present scores under each split of the weights, and under the benchmark ('pca').
WITH weighted AS (
    SELECT area, socioeconomic_vulnerability AS s, education_access AS e,
           unnest(['-20%', '-10%', '+0%', '+10%', '+20%']) AS scenario, unnest([0.3, 0.4, 0.5, 0.6, 0.7]) AS weight
    FROM index_single
    WHERE score IS NOT NULL
)
SELECT scenario, area, coalesce(s * weight::DOUBLE + e * (1 - weight)::DOUBLE, s, e) AS score FROM weighted
UNION ALL
SELECT 'pca', area, score FROM index_pca WHERE score IS NOT NULL
