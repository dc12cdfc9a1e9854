-- The eight nearest others of every area on each map, by exhaustive search.
SELECT layer, a.area, b.area AS neighbour,
       sqrt((a.centroid_x - b.centroid_x) * (a.centroid_x - b.centroid_x)
            + (a.centroid_y - b.centroid_y) * (a.centroid_y - b.centroid_y)) AS distance,
       row_number() OVER (PARTITION BY layer, a.area ORDER BY distance, b.area)::INTEGER AS neighbour_rank
FROM mapped_scores a
JOIN mapped_scores b USING (layer)
WHERE a.area <> b.area
QUALIFY neighbour_rank <= 8
