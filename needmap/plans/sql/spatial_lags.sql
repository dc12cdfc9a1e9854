-- Every scored area's deviation, lag and local statistic under each definition of neighbours.
WITH variants(variant, layer, k) AS (
    VALUES ('knn4', 'own', 4), ('knn6', 'own', 6), ('knn8', 'own', 8), ('queen', 'own', 0),
           ('crosswalk', 'crosswalk', 6)
), centred AS (
    SELECT variant, area, score, score - avg(score) OVER (PARTITION BY variant) AS deviation
    FROM mapped_scores
    JOIN variants USING (layer)
), links AS (
    SELECT variant, area, neighbour FROM nearest_areas JOIN variants USING (layer) WHERE neighbour_rank <= k
    UNION ALL
    SELECT 'queen', area, neighbour FROM queen_weights
), lags AS (
    SELECT links.variant, links.area, avg(deviation) AS mean_deviation
    FROM links
    JOIN centred ON centred.variant = links.variant AND centred.area = neighbour
    GROUP BY ALL
)
SELECT variant, mean_deviation IS NULL AS is_island, area, score, deviation, coalesce(mean_deviation, 0) AS spatial_lag,
       (count(*) OVER w - 1) * deviation * spatial_lag / sum(deviation * deviation) OVER w AS local_i,
       if(deviation > 0, 'High', 'Low') || '-' || if(spatial_lag > 0, 'High', 'Low') AS quadrant
FROM centred
LEFT JOIN lags USING (variant, area)
WINDOW w AS (PARTITION BY variant)
