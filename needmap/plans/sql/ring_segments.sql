-- One row per vertex of every ring, with the vertex after it.
WITH polygons AS (
    SELECT shape_id, unnest(geom) AS polygon, generate_subscripts(geom, 1) AS polygon_no FROM area_shapes
), rings AS (
    SELECT shape_id, polygon_no, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no FROM polygons
), steps AS (
    SELECT shape_id, polygon_no, ring_no, list_min(ring) AS origin, unnest(ring) AS tail, unnest(ring[2:]) AS head
    FROM rings
)
SELECT shape_id, polygon_no, ring_no, origin[1] AS x0, origin[2] AS y0, tail[1] AS x1, tail[2] AS y1, head[1] AS x2,
       head[2] AS y2, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS swept
FROM steps
