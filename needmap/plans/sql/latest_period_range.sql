WITH lists AS (
    SELECT response_id, office_id, dataset,
           list_reverse_sort(list_filter(json_extract(reply, '$.data[1][*].th_id'),
                                         lambda id: json_type(id) IN ('BIGINT', 'UBIGINT'))::BIGINT[])[:3] AS ids
    FROM parsed_replies
    WHERE endpoint = 'periods' AND outcome = 'accepted'
)
SELECT response_id, office_id, dataset, len(ids)::INTEGER AS n_periods,
       CASE WHEN len(ids) > 1 THEN ids[-1] || ':' || ids[1] ELSE ids[1]::VARCHAR END AS period_range
FROM lists
