WITH fitted AS (
    SELECT area, score, stunting_rate, regr_slope(stunting_rate, score) OVER () AS slope,
           regr_intercept(stunting_rate, score) OVER () AS intercept,
           stunting_rate - intercept - slope * score AS residual
    FROM index_single
)
SELECT area, score, stunting_rate, residual, residual / stddev_samp(residual) OVER () AS residual_z, slope, intercept
FROM fitted
QUALIFY abs(residual_z) > 1.5
