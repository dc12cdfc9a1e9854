SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(a.reading + b.reading) AS n_pairs,
       corr(a.reading, b.reading) AS pearson_r
FROM readings a
JOIN readings b USING (area)
GROUP BY ALL
