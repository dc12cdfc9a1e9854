-- The centred socioeconomic indicators of complete areas, for all three ('pca') and without each one in turn.
WITH inputs AS (
    SELECT *
    FROM (SELECT area, indicator, scaled, unnest(['pca', 'poverty_rate', 'ipm', 'expenditure_per_capita']) AS fit
          FROM scale_indicators)
    WHERE indicator NOT IN (fit, 'participation_rate')
    QUALIFY bool_and(scaled IS NOT NULL) OVER (PARTITION BY fit, area)
)
SELECT *, avg(scaled) OVER (PARTITION BY fit, indicator) AS fit_mean, scaled - fit_mean AS deviation FROM inputs
