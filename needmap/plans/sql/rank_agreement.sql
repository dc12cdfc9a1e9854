-- The agreement of each comparison, for the top 4, 5 and 10.
SELECT test, label, top_n, count(*) AS n_compared, corr(base_place, other_place) AS rank_spearman,
       var_samp(base) AS variance_base, var_samp(other) AS variance_variant, avg(abs(base - other)) AS mean_abs_diff,
       count(*) FILTER (base_rank <= top_n AND other_rank <= top_n) AS top_overlap,
       top_overlap / top_n AS top_overlap_fraction, max(shift) AS max_shift,
       first(area ORDER BY shift DESC, area) AS max_shift_area
FROM (SELECT *, unnest([4, 5, 10]) AS top_n FROM ranked_comparisons)
GROUP BY test, label, top_n
