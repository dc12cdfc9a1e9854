-- Every area's component, its two dimensions and its score under each fit.
WITH projected AS (
    SELECT fit, area, sum(loading * deviation ORDER BY indicator) AS component
    FROM centred_inputs
    JOIN fitted_components USING (fit, indicator)
    GROUP BY ALL
), dimensions AS (
    SELECT fit, area, component, education_access AS e,
           (component - min(component) OVER w) / (max(component) OVER w - min(component) OVER w) AS s
    FROM (SELECT *, unnest(['pca', 'poverty_rate', 'ipm', 'expenditure_per_capita']) AS fit FROM index_single)
    LEFT JOIN projected USING (fit, area)
    WINDOW w AS (PARTITION BY fit)
)
SELECT *, coalesce((s + e) / 2, s, e) AS score FROM dimensions
