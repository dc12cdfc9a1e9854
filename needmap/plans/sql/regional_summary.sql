SELECT region_name, region_no, CASE WHEN count(area) > 0 THEN count(score) END AS n_scored, avg(score) AS mean_score,
       median(score) AS median_score, var_samp(score) AS score_variance, stddev_samp(score) AS score_std
FROM regional_scores
GROUP BY ALL
