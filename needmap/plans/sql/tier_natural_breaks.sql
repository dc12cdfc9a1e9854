SELECT area, i.score, tier AS tier_jenks, max(i.score) OVER (PARTITION BY tier) AS upper_break,
       coalesce(least(abs(i.score - break_1), abs(i.score - break_2), abs(i.score - break_3)) < 0.02, false)
           AS tier_boundary_flag
FROM index_single i
LEFT JOIN (SELECT * FROM scenario_tiers WHERE scenario = '+0%') USING (area)
