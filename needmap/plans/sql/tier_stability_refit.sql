SELECT v.scenario, v.break_1, v.break_2, v.break_3, count(*) AS n_compared,
       count(*) FILTER (v.tier <> b.tier) AS n_changed, 1 - n_changed / n_compared AS stable_fraction
FROM scenario_tiers v
JOIN scenario_tiers b USING (area)
WHERE b.scenario = '+0%' AND v.scenario <> 'pca'
GROUP BY v.scenario, v.break_1, v.break_2, v.break_3
