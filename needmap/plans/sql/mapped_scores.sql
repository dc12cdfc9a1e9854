-- Three maps: all located areas, the scored ones, and the scored ones with split areas moved onto their parents.
SELECT 'located' AS layer, area, centroid_x, centroid_y, NULL::DOUBLE AS score FROM area_centroids
UNION ALL
SELECT 'own', area, centroid_x, centroid_y, score
FROM area_centroids
JOIN index_single USING (area)
WHERE score IS NOT NULL
UNION ALL
SELECT 'crosswalk', i.area, c.centroid_x, c.centroid_y, score
FROM index_single i
LEFT JOIN area_hierarchy h ON h.area = i.area
LEFT JOIN area_centroids parent ON parent.area = h.parent_area
JOIN area_centroids c ON c.area = coalesce(parent.area, i.area)
WHERE score IS NOT NULL
