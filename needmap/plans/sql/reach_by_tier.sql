SELECT coalesce(region_name, 'Unmapped') AS region_name, coalesce(tier_jenks, 'Unscored') AS tier_jenks,
       count(*) AS n_areas, sum(reading) AS total_population, sum(reach) AS total_reach,
       sum(reading * score_percentile / 100) AS priority_population, count(*) - count(reach) AS n_without_reach
FROM build_rankings
JOIN readings USING (area)
LEFT JOIN area_hierarchy USING (area)
WHERE indicator = 'population'
GROUP BY 1, 2
