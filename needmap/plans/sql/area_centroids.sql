WITH rings AS (
    SELECT area, shape_id, if(ring_no = 1, 1, -1) * abs(sum(swept)) / 2 AS weight,
           x0 + sum((x1 + x2 - 2 * x0) * swept) / (3 * sum(swept)) AS x,
           y0 + sum((y1 + y2 - 2 * y0) * swept) / (3 * sum(swept)) AS y
    FROM ring_segments
    JOIN form_defects USING (shape_id)
    WHERE defect IS NULL AND area IS NOT NULL
    GROUP BY area, shape_id, polygon_no, ring_no, x0, y0
)
SELECT area, shape_id, sum(weight * x ORDER BY weight, x) / sum(weight ORDER BY weight) AS centroid_x,
       sum(weight * y ORDER BY weight, y) / sum(weight ORDER BY weight) AS centroid_y, sum(weight) AS surface
FROM rings
GROUP BY area, shape_id
HAVING surface > 0
QUALIFY shape_id = min(shape_id) OVER (PARTITION BY area)
