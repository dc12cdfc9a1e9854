-- With three groups both tails have a closed form.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY score) AS ties, rank() OVER (ORDER BY score) + (ties - 1) / 2 AS mid_rank,
           avg(score) OVER () AS grand_mean
    FROM regional_scores
    WHERE score IS NOT NULL
), per_region AS (
    SELECT region_no, count(*) AS size, count(*) * pow(avg(score - grand_mean), 2) AS between_squares,
           count(*) * var_pop(score) AS within_squares, pow(sum(mid_rank), 2) / count(*) AS rank_term,
           sum(ties * ties - 1) AS tie_term
    FROM ranked
    GROUP BY ALL
), tested AS (
    SELECT list(size ORDER BY region_no) AS sizes, sum(size)::DOUBLE AS n,
           sum(between_squares) / 2 / (sum(within_squares) / (n - 3)) AS f,
           (12 / (n * (n + 1)) * sum(rank_term) - 3 * (n + 1)) / (1 - sum(tie_term) / (n * n * n - n)) AS h,
           pow(1 + 2 * f / (n - 3), -(n - 3) / 2) AS f_tail, exp(-h / 2) AS h_tail
    FROM per_region
)
SELECT sizes[1] AS n_western, sizes[2] AS n_central, sizes[3] AS n_eastern,
       f AS anova_f, f_tail * (f_tail >= 1e-300)::INT AS anova_p, f_tail < 0.05 AS anova_significant,
       h AS kruskal_h, h_tail * (h_tail >= 1e-300)::INT AS kruskal_p, h_tail < 0.05 AS kruskal_significant
FROM tested
