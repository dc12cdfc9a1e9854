WITH RECURSIVE members AS (
    SELECT area, score FROM moran_local WHERE quadrant = 'High-High'
), reached(origin, area) AS (
    SELECT area, area FROM members
    UNION
    SELECT origin, neighbour FROM reached JOIN queen_weights USING (area) WHERE neighbour IN (SELECT area FROM members)
)
SELECT origin AS area, min(reached.area) AS hotspot, count(*) AS n_areas, avg(score) AS mean_score
FROM reached
JOIN members USING (area)
GROUP BY origin
