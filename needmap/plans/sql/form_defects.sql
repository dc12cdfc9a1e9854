-- Each shape's first defect short of a crossing.
SELECT shape_id, area, CASE
    WHEN coalesce(len(geom), 0) = 0 THEN 'missing'
    WHEN list_bool_or(list_transform(geom, lambda p: coalesce(len(p), 0) = 0 OR list_count(p) < len(p)))
        OR shape_id IN (SELECT shape_id FROM ring_segments WHERE (isfinite(x1) AND isfinite(y1)) IS NOT TRUE)
        THEN 'malformed'
    WHEN list_bool_or(list_transform(flatten(geom), lambda r: len(r) < 4)) THEN 'too_few_points'
    WHEN list_bool_or(list_transform(flatten(geom), lambda r: r[1][:2] <> r[-1][:2])) THEN 'open_ring'
    WHEN shape_id IN (SELECT shape_id FROM ring_segments GROUP BY shape_id, polygon_no, ring_no
                      HAVING abs(sum(swept)) / 2 < 1e-12) THEN 'zero_area'
    END AS defect
FROM area_shapes
