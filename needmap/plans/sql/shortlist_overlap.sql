SELECT label AS variant, count(*) AS n_compared, top_n, count(*) FILTER (base_rank <= top_n) AS n_base,
       count(*) FILTER (other_rank <= top_n) AS n_variant,
       count(*) FILTER (base_rank <= top_n AND other_rank <= top_n) AS n_both,
       n_both / (n_base + n_variant - n_both) AS jaccard
FROM (SELECT *, ceil(count(*) OVER (PARTITION BY label) / 10)::BIGINT AS top_n
      FROM ranked_comparisons
      WHERE test = 'scenario' AND label <> '+0%')
GROUP BY label, top_n
