WITH cells AS (
    SELECT column_name, CASE WHEN cell <> 'nan' OR column_name = 'stunting_category' THEN cell END AS cell
    FROM (SELECT COLUMNS(* EXCLUDE (area))::VARCHAR FROM area_indicators)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), bounds(column_name, low, high) AS (
    VALUES ('population', 1, 6e7), ('expenditure_per_capita', 1, 5e7), ('poverty_rate', 0, 100), ('ipm', 0, 100),
           ('participation_rate', 0, 100), ('stunting_rate', 0, 100)
)
SELECT column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
       count(*) FILTER (TRY_CAST(cell AS DOUBLE) < low) AS n_below,
       count(*) FILTER (TRY_CAST(cell AS DOUBLE) > high) AS n_above, n_below + n_above = 0 AS passed
FROM cells
LEFT JOIN bounds USING (column_name)
GROUP BY column_name
