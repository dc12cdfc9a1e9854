-- Each reply once, with its body as JSON if it is an object, and its outcome.
WITH parsed AS (
    SELECT * EXCLUDE (body), count(*) AS n_deliveries,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS reply
    FROM api_responses
    GROUP BY ALL
)
SELECT *, CASE WHEN reply IS NULL THEN 'unreadable' WHEN (reply ->> 'status') = 'OK' THEN 'accepted' ELSE 'rejected' END
              AS outcome
FROM parsed
