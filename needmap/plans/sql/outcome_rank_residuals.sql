SELECT area, score, stunting_rate, rank() OVER (ORDER BY score DESC) AS score_rank,
       rank() OVER (ORDER BY stunting_rate DESC) AS outcome_rank, score_rank - outcome_rank AS rank_gap,
       ['better than predicted', 'as predicted', 'worse than predicted'][2 + sign(rank_gap)] AS verdict
FROM index_single
WHERE score + stunting_rate IS NOT NULL
