WITH fences AS (
    SELECT indicator, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM readings
    WHERE indicator NOT IN ('population', 'stunting_rate')
    GROUP BY indicator
)
SELECT area, indicator, reading, lower_fence, upper_fence, CASE WHEN reading < q1 THEN 'low' ELSE 'high' END AS side
FROM readings
JOIN fences USING (indicator)
WHERE reading NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
