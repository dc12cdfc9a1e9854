WITH corners AS (
    SELECT DISTINCT area, x1, y1 FROM ring_segments JOIN area_centroids USING (shape_id)
), links AS (
    SELECT DISTINCT a.area, b.area AS neighbour FROM corners a JOIN corners b USING (x1, y1) WHERE a.area <> b.area
)
SELECT *, count(*) OVER (PARTITION BY area) AS n_neighbours, 1 / n_neighbours AS weight FROM links
