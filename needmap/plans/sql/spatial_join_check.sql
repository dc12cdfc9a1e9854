WITH matched AS (
    SELECT area, count(shape_id) OVER (PARTITION BY area) AS n_shapes,
           [CASE WHEN shape_id IS NULL THEN 'no_shape' WHEN crs IS NULL THEN 'no_crs' END,
            CASE WHEN data_completeness IS NULL THEN 'no_ranking' WHEN score IS NULL THEN 'null_score' END,
            CASE WHEN n_shapes > 1 THEN 'duplicate_shape' END,
            CASE WHEN defect = 'missing' THEN 'null_geometry' WHEN NOT is_valid THEN 'invalid_geometry' END] AS problems
    FROM index_single
    FULL JOIN (SELECT geometry_validity.*, crs FROM geometry_validity JOIN area_shapes USING (shape_id)) USING (area)
    WHERE area IS NOT NULL
)
SELECT DISTINCT area, unnest(list_distinct(problems)) AS problem, n_shapes FROM matched
