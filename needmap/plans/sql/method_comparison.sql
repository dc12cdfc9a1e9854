SELECT index_method, n_pairs, pearson_r, spearman_r, pearson_r_full, spearman_r_full, n_compared, rank_spearman,
       top_overlap, max_shift, max_shift_area
FROM method_outcomes
JOIN rank_agreement ON test = 'method' AND label = index_method AND top_n = 5
