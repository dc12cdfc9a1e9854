SELECT area, score, CASE WHEN score IS NOT NULL THEN rank() OVER (ORDER BY score DESC) END AS score_rank,
       CASE WHEN score IS NOT NULL THEN
           100 * (rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2) / count(score) OVER ()
       END AS score_percentile
FROM index_single
