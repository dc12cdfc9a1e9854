WITH complete AS (
    SELECT area, ((max(x) OVER () - x) / (max(x) OVER () - min(x) OVER ())
                  + (max(p) OVER () - p) / (max(p) OVER () - min(p) OVER ())) / 2 AS score_excluding
    FROM (SELECT area, expenditure_per_capita AS x, participation_rate AS p FROM area_indicators)
    WHERE isfinite(x) AND isfinite(p)
)
SELECT area, CASE WHEN score_excluding IS NULL THEN 'insufficient data' ELSE 'complete' END AS coverage, score,
       score_rank AS rank_reweighted, score_excluding, rank_excluding, rank_excluding - score_rank AS rank_shift
FROM rank_percentile
LEFT JOIN (SELECT *, rank() OVER (ORDER BY score_excluding DESC) AS rank_excluding FROM complete) USING (area)
