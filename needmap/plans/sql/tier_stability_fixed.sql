WITH moves AS (
    SELECT v.scenario,
           1 + (v.score > break_1)::INT + (v.score > break_2)::INT + (v.score > break_3)::INT - tier_no AS rise
    FROM scenario_scores v
    JOIN scenario_tiers b USING (area)
    WHERE b.scenario = '+0%' AND v.scenario <> 'pca'
)
SELECT scenario, count(*) AS n_compared, count(*) FILTER (rise > 0) AS n_up, count(*) FILTER (rise < 0) AS n_down,
       n_up + n_down AS n_changed, 1 - n_changed / n_compared AS stable_fraction
FROM moves
GROUP BY scenario
