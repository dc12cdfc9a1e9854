SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, endpoint, count(*) AS n_replies,
       count(*) FILTER (outcome = 'accepted') AS n_accepted, count(*) FILTER (outcome = 'rejected') AS n_rejected,
       count(*) FILTER (outcome = 'unreadable') AS n_unreadable
FROM parsed_replies
GROUP BY ALL
