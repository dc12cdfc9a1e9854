SELECT score_rank, area, score_percentile, score, tier_jenks, data_completeness, stunting_rate
FROM build_rankings
WHERE tier_jenks IN ('High', 'Critical') AND regexp_matches(area, 'north|south|^port', 'i')
