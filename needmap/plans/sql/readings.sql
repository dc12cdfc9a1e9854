-- The wide table in long form, with non-finite values as null.
SELECT area, indicator, CASE WHEN isfinite(cell) THEN cell END AS reading
FROM area_indicators
UNPIVOT INCLUDE NULLS (cell FOR indicator IN (
    poverty_rate, ipm, population, participation_rate, expenditure_per_capita, stunting_rate))
