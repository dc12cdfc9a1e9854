WITH cut AS (
    SELECT area, score, quantile_cont(score, [0.25, 0.5, 0.75]) OVER () AS q,
           quantile_cont(score, [0.2, 0.4, 0.6, 0.8]) OVER () AS f
    FROM index_single
)
SELECT area, score,
       ['Low', 'Medium', 'High', 'Critical'][1 + (score > q[1])::INT + (score > q[2])::INT + (score > q[3])::INT]
           AS tier_quartile,
       ['Very Low', 'Low', 'Medium', 'High', 'Very High'][
           1 + (score > f[1])::INT + (score > f[2])::INT + (score > f[3])::INT + (score > f[4])::INT] AS tier_quintile
FROM cut
