SELECT indicator AS variable, count(reading) AS n_values, avg(reading) AS mean_value, stddev_samp(reading) AS std_dev,
       min(reading) AS min_value, quantile_cont(reading, 0.25) AS q1, median(reading) AS median_value,
       quantile_cont(reading, 0.75) AS q3, max(reading) AS max_value, skewness(reading - centre) AS skew
FROM (SELECT *, avg(reading) OVER (PARTITION BY indicator) AS centre
      FROM (SELECT * FROM readings UNION ALL SELECT area, 'score', score FROM index_single))
GROUP BY ALL
