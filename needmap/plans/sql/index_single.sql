WITH dimensions AS (
    SELECT area, max(scaled) FILTER (indicator = 'expenditure_per_capita') AS s,
           max(scaled) FILTER (indicator = 'participation_rate') AS e,
           max(reading) FILTER (indicator = 'population') AS people,
           max(reading) FILTER (indicator = 'stunting_rate') AS outcome
    FROM readings
    LEFT JOIN scale_indicators USING (area, indicator)
    GROUP BY area
)
SELECT area, s AS socioeconomic_vulnerability, e AS education_access,
       CASE WHEN s IS NOT NULL THEN 1 / list_count([s, e]) END AS socioeconomic_weight,
       CASE WHEN e IS NOT NULL THEN 1 / list_count([s, e]) END AS education_weight,
       coalesce((s + e) / 2, s, e) AS score,
       CASE WHEN s + e IS NOT NULL THEN 'full'
            ELSE 'partial: ' || concat_ws(', ', CASE WHEN s IS NULL THEN 'socioeconomic_vulnerability' END,
                                          CASE WHEN e IS NULL THEN 'education_access' END) || ' unavailable'
       END AS data_completeness,
       people * outcome / 100 AS reach, outcome AS stunting_rate, stunting_category
FROM dimensions
JOIN area_indicators USING (area)
