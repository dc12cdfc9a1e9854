WITH cells AS (
    SELECT tier_primary, unnest(['Low', 'Medium', 'High', 'Critical']) AS tier_pca
    FROM (SELECT unnest(['Low', 'Medium', 'High', 'Critical']) AS tier_primary)
), tiered AS (
    SELECT area, a.tier AS tier_primary, b.tier AS tier_pca
    FROM scenario_tiers a
    JOIN scenario_tiers b USING (area)
    WHERE a.scenario = '+0%' AND b.scenario = 'pca'
)
SELECT tier_primary, tier_pca, count(area) AS n_areas, count(area) / (SELECT count(*) FROM tiered) AS area_share
FROM cells
LEFT JOIN tiered USING (tier_primary, tier_pca)
GROUP BY tier_primary, tier_pca
