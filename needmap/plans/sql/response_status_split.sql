SELECT response_id, office_id, endpoint, n_deliveries, outcome,
       CASE WHEN json_type(reply, '$.status') = 'VARCHAR' THEN reply ->> 'status' END AS reply_status,
       CASE WHEN json_type(reply, '$.message') = 'VARCHAR' THEN reply ->> 'message' END AS reply_message
FROM parsed_replies
