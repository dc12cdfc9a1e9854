WITH methods(tier_method, breaks) AS (
    SELECT 'quartile', quantile_cont(score, [0.25, 0.5, 0.75]) FROM index_single
    UNION ALL SELECT 'quintile', quantile_cont(score, [0.2, 0.4, 0.6, 0.8]) FROM index_single
    UNION ALL SELECT 'jenks', [break_1, break_2, break_3] FROM natural_breaks WHERE scenario = '+0%'
    UNION ALL SELECT 'policy', [0.25, 0.5, 0.75]
), tiers AS (
    SELECT *, breaks[tier_no - 1] AS lower_break, breaks[tier_no] AS upper_break,
           CASE WHEN len(breaks) = 4 THEN ['Very Low', 'Low', 'Medium', 'High', 'Very High'][tier_no]
                ELSE ['Low', 'Medium', 'High', 'Critical'][tier_no] END AS tier
    FROM (SELECT *, unnest(range(1, len(breaks) + 2))::INTEGER AS tier_no FROM methods)
)
SELECT tier_method, tier_no, tier, lower_break, upper_break, count(score) AS n_areas,
       count(*) FILTER (list_min(list_transform(breaks, lambda b: abs(score - b))) < 0.02) AS n_borderline
FROM tiers
LEFT JOIN index_single ON score > coalesce(lower_break, -1) AND score <= coalesce(upper_break, 2)
GROUP BY ALL
