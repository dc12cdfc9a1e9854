WITH picked AS (
    SELECT direction, dataset, area, first(x ORDER BY direction * ref_year, row_id) AS x
    FROM (SELECT *, unnest([-1, 1]) AS direction FROM plausible_inputs)
    GROUP BY ALL
), scaled AS (
    SELECT *, (max(x) OVER w - x) / nullif(max(x) OVER w - min(x) OVER w, 0) AS need
    FROM picked
    WINDOW w AS (PARTITION BY direction, dataset)
), scored AS (
    SELECT area, avg(need) FILTER (direction < 0) AS score_latest, avg(need) FILTER (direction > 0) AS score_earliest
    FROM scaled
    GROUP BY area
)
SELECT *, rank() OVER (ORDER BY score_latest DESC) AS rank_latest,
       rank() OVER (ORDER BY score_earliest DESC) AS rank_earliest, rank_earliest - rank_latest AS rank_shift
FROM scored
WHERE score_latest + score_earliest IS NOT NULL
