WITH turned AS (
    SELECT area, indicator, CASE WHEN indicator = 'poverty_rate' THEN reading ELSE -reading END AS aligned
    FROM readings
    WHERE indicator NOT IN ('population', 'stunting_rate')
)
SELECT *, (aligned - min(aligned) OVER w) / (max(aligned) OVER w - min(aligned) OVER w) AS scaled,
       min(aligned) OVER w AS fit_min, max(aligned) OVER w AS fit_max, count(aligned) OVER w AS n_present,
       count(*) OVER w - count(aligned) OVER w AS n_missing
FROM turned
WINDOW w AS (PARTITION BY indicator)
