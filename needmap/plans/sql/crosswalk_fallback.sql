SELECT i.area,
       CASE WHEN c.area = i.area THEN 'own' WHEN c.area IS NULL THEN 'none' ELSE 'parent' END AS geometry_source,
       c.area AS geometry_area, c.shape_id, c.centroid_x, c.centroid_y, score
FROM index_single i
LEFT JOIN area_hierarchy h ON h.area = i.area
LEFT JOIN area_centroids own ON own.area = i.area
LEFT JOIN area_centroids c ON c.area = coalesce(own.area, h.parent_area)
