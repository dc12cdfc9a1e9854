WITH weighted AS (
    SELECT *, 0.25 / nullif(0.25 * count(scaled) OVER (PARTITION BY area), 0) AS weight,
           list_position(['poverty_rate', 'ipm', 'expenditure_per_capita', 'participation_rate'], indicator) AS place
    FROM scale_indicators
), scored AS (
    SELECT area, count(scaled)::INTEGER AS n_dimensions, sum(scaled * weight ORDER BY place) AS score,
           string_agg(indicator, ', ' ORDER BY place) FILTER (scaled IS NULL) AS lacking
    FROM weighted
    GROUP BY area
)
SELECT area, n_dimensions, score, CASE WHEN score IS NOT NULL THEN rank() OVER (ORDER BY score DESC) END AS score_rank,
       coalesce('partial: ' || lacking || ' unavailable', 'full') AS data_completeness
FROM scored
