SELECT area, neighbour, neighbour_rank, distance, 1 / count(*) OVER (PARTITION BY area) AS weight
FROM nearest_areas
WHERE layer = 'located' AND neighbour_rank <= 6
