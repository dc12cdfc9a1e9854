WITH crossed AS (
    SELECT DISTINCT shape_id, 'crossing' AS crossing
    FROM ring_segments a
    JOIN ring_segments b USING (shape_id)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
)
SELECT shape_id, area, coalesce(defect, crossing) IS NULL AS is_valid, coalesce(defect, crossing) AS defect
FROM form_defects
LEFT JOIN crossed USING (shape_id)
