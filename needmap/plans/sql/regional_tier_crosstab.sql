SELECT region_name, region_no, count(*) FILTER (tier_jenks = 'Low') AS n_low,
       count(*) FILTER (tier_jenks = 'Medium') AS n_medium, count(*) FILTER (tier_jenks = 'High') AS n_high,
       count(*) FILTER (tier_jenks = 'Critical') AS n_critical
FROM regional_scores
LEFT JOIN tier_natural_breaks USING (area)
GROUP BY ALL
