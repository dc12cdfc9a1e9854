-- The first principal component of each fit, by power iteration.
WITH RECURSIVE scatter AS MATERIALIZED (
    SELECT fit, a.indicator AS i, b.indicator AS j, sum(a.deviation * b.deviation) AS total
    FROM centred_inputs a
    JOIN centred_inputs b USING (fit, area)
    GROUP BY ALL
), iteration(step, fit, indicator, loading, eigenvalue) AS (
    SELECT 0, fit, i, 1::DOUBLE, 0::DOUBLE FROM scatter WHERE i = j
    UNION ALL
    SELECT step + 1, fit, i, image / sqrt(sum(image * image) OVER (PARTITION BY fit)),
           sqrt(sum(image * image) OVER (PARTITION BY fit))
    FROM (SELECT step, scatter.fit, i, sum(total * loading) AS image
          FROM iteration
          JOIN scatter ON scatter.fit = iteration.fit AND j = indicator
          WHERE step < 100
          GROUP BY ALL)
)
SELECT fit, indicator, loading,
       eigenvalue / (SELECT sum(total) FROM scatter WHERE i = j AND scatter.fit = iteration.fit) AS variance_explained
FROM iteration
WHERE step = 100
