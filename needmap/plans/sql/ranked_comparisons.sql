-- Base and variant scores side by side for every stress test, ranked among the areas that have both.
WITH pairs(test, label, area, base, other) AS (
    SELECT 'scenario', scenario, area, i.score, s.score FROM scenario_scores s JOIN index_single i USING (area)
    UNION ALL
    SELECT 'method', index_method, area, p.score, m.score FROM method_scores m JOIN index_pca p USING (area)
    UNION ALL
    SELECT 'drop', replace(fit, 'pca', 'participation_rate'), area, p.score, if(fit = 'pca', s, c.score)
    FROM component_scores c
    JOIN index_pca p USING (area)
)
SELECT *, rank() OVER b AS base_rank, rank() OVER o AS other_rank, abs(base_rank - other_rank) AS shift,
       base_rank + count(*) OVER b AS base_place, other_rank + count(*) OVER o AS other_place
FROM pairs
WHERE base + other IS NOT NULL
WINDOW b AS (PARTITION BY test, label ORDER BY base DESC), o AS (PARTITION BY test, label ORDER BY other DESC)
