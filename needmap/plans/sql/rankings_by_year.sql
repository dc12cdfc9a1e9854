WITH picked AS (
    SELECT ref_year, dataset, area, first(x ORDER BY row_id) AS x
    FROM plausible_inputs
    WHERE ref_year BETWEEN 2010 AND 2030
    GROUP BY ALL
), scaled AS (
    SELECT *, (max(x) OVER w - x) / nullif(max(x) OVER w - min(x) OVER w, 0) AS need
    FROM picked
    WINDOW w AS (PARTITION BY ref_year, dataset)
), ranked AS (
    SELECT area, ref_year, avg(need) AS score, count(need)::INTEGER AS n_dimensions,
           rank() OVER (PARTITION BY ref_year ORDER BY avg(need) DESC) AS score_rank
    FROM scaled
    WHERE need IS NOT NULL
    GROUP BY area, ref_year
)
SELECT this.*, this.score_rank - previous.score_rank AS rank_change
FROM ranked this
LEFT JOIN ranked previous ON previous.area = this.area AND previous.ref_year = this.ref_year - 1
