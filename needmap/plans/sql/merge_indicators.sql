WITH wide AS (
    SELECT area,
           max(reading) FILTER (dataset = 'poverty') AS poverty_rate,
           max(ref_year) FILTER (dataset = 'poverty') AS poverty_rate_year,
           max(reading) FILTER (dataset = 'ipm') AS ipm,
           max(ref_year) FILTER (dataset = 'ipm') AS ipm_year,
           max(reading) FILTER (dataset = 'population') AS population,
           max(ref_year) FILTER (dataset = 'population') AS population_year,
           max(reading) FILTER (dataset = 'education') AS participation_rate,
           max(ref_year) FILTER (dataset = 'education') AS participation_rate_year,
           max(reading) FILTER (dataset = 'expenditure') AS expenditure_per_capita,
           max(ref_year) FILTER (dataset = 'expenditure') AS expenditure_per_capita_year,
           max(reading) FILTER (dataset = 'stunting') AS stunting_rate,
           max(category) FILTER (dataset = 'stunting') AS stunting_category,
           max(ref_year) FILTER (dataset = 'stunting') AS stunting_rate_year
    FROM (SELECT DISTINCT area FROM build_name_lookup)
    LEFT JOIN latest_observations USING (area)
    GROUP BY area
)
SELECT *, (population BETWEEN 1 AND 6e7 AND expenditure_per_capita BETWEEN 1 AND 5e7
           AND least(poverty_rate, ipm, participation_rate, stunting_rate) >= 0
           AND greatest(poverty_rate, ipm, participation_rate, stunting_rate) <= 100) IS NOT FALSE AS in_range
FROM wide
