SELECT area, score_rank, score_percentile, i.score, tier_jenks, tier_boundary_flag, tier_quartile, tier_quintile,
       tier_policy, p.score AS pca_score, 'single_indicator:expenditure_per_capita' AS methodology,
       i.socioeconomic_vulnerability, i.education_access, i.data_completeness, reach, stunting_rate, stunting_category
FROM index_single i
JOIN index_pca p USING (area)
JOIN rank_percentile USING (area)
JOIN tier_natural_breaks USING (area)
JOIN tier_quantiles USING (area)
JOIN tier_fixed USING (area)
