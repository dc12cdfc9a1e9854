-- The three Fisher-Jenks breaks of each scenario, by the plain quadratic recurrence.
WITH prefix AS (
    SELECT scenario, score, (sum(count(*)) OVER w)::DOUBLE AS n, sum(sum(score)) OVER w AS total
    FROM scenario_scores
    GROUP BY scenario, score
    WINDOW w AS (PARTITION BY scenario ORDER BY score)
), two AS (
    SELECT b.*, min({cost: -a.total * a.total / a.n - (b.total - a.total) * (b.total - a.total) / (b.n - a.n),
                     break_1: a.score}) AS best
    FROM prefix a
    JOIN prefix b ON a.scenario = b.scenario AND a.n < b.n
    GROUP BY ALL
), three AS (
    SELECT b.*, min({cost: a.best.cost - (b.total - a.total) * (b.total - a.total) / (b.n - a.n),
                     break_2: a.score, break_1: a.best.break_1}) AS best
    FROM two a
    JOIN prefix b ON a.scenario = b.scenario AND a.n < b.n
    GROUP BY ALL
), four AS (
    SELECT b.scenario, min({cost: a.best.cost - (b.total - a.total) * (b.total - a.total) / (b.n - a.n),
                            break_3: a.score, break_2: a.best.break_2, break_1: a.best.break_1}) AS best
    FROM three a
    JOIN (SELECT * FROM prefix QUALIFY n = max(n) OVER (PARTITION BY scenario)) b
        ON a.scenario = b.scenario AND a.n < b.n
    GROUP BY ALL
)
SELECT scenario, best.break_1, best.break_2, best.break_3 FROM four
