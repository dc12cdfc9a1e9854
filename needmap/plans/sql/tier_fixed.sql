SELECT area, score,
       ['Low', 'Medium', 'High', 'Critical'][1 + (score > 0.25)::INT + (score > 0.5)::INT + (score > 0.75)::INT]
           AS tier_policy
FROM index_single
