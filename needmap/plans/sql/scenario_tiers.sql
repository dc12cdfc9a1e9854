-- Every scored area's natural-breaks tier in each scenario.
SELECT *, 1 + (score > break_1)::INT + (score > break_2)::INT + (score > break_3)::INT AS tier_no,
       ['Low', 'Medium', 'High', 'Critical'][tier_no] AS tier
FROM scenario_scores
JOIN natural_breaks USING (scenario)
