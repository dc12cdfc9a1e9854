WITH newest AS (
    SELECT office_id, dataset, max(response_id) AS response_id, arg_max(outcome, response_id) = 'accepted' AS is_good
    FROM parsed_replies
    WHERE endpoint = 'data'
    GROUP BY ALL
), assessed AS (
    SELECT n.office_id, n.dataset, response_id, is_good, count(area_no) AS n_cells, max(ref_year) AS last_year,
           count(area_no) = 0 OR count(DISTINCT area_name) NOT BETWEEN min(min_areas) AND min(max_areas)
               OR bool_or(non_numeric OR ref_year IS NULL OR ref_year NOT BETWEEN min_year AND max_year
                          OR reading NOT BETWEEN min_value AND max_value) AS is_broken
    FROM newest n
    JOIN dataset_specs USING (dataset)
    LEFT JOIN decode_stat_cubes USING (response_id)
    WHERE table_id IS NOT NULL
    GROUP BY n.office_id, n.dataset, response_id, is_good
)
SELECT office_id, dataset, response_id,
       CASE WHEN NOT is_good THEN 'bad_response' WHEN is_broken THEN 'contract_failed' ELSE 'success' END AS outcome,
       CASE WHEN is_good THEN n_cells END AS n_rows,
       CASE WHEN outcome = 'success' THEN last_year::VARCHAR END AS dataset_version
FROM assessed
