-- The correlation of each method's score with the outcome, over all areas and over complete ones.
WITH pairs AS (
    SELECT index_method, m.score, stunting_rate, unnest(list_distinct([false, is_full])) AS only_full
    FROM method_scores m
    JOIN index_single USING (area)
    WHERE m.score + stunting_rate IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER s + count(*) OVER s AS score_place, rank() OVER o + count(*) OVER o AS outcome_place
    FROM pairs
    WINDOW s AS (PARTITION BY index_method, only_full ORDER BY score),
           o AS (PARTITION BY index_method, only_full ORDER BY stunting_rate)
)
SELECT index_method, count(*) FILTER (NOT only_full) AS n_pairs,
       corr(score, stunting_rate) FILTER (NOT only_full) AS pearson_r,
       corr(score_place, outcome_place) FILTER (NOT only_full) AS spearman_r, count(*) FILTER (only_full) AS n_full,
       corr(score, stunting_rate) FILTER (only_full) AS pearson_r_full,
       corr(score_place, outcome_place) FILTER (only_full) AS spearman_r_full
FROM ranked
GROUP BY ALL
