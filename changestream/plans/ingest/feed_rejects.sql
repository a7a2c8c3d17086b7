SELECT line_id, connection_id, received_at, payload,
       CASE WHEN kind IS NULL THEN 'malformed' ELSE 'not_object' END AS reason
FROM feed_payloads
WHERE kind IS DISTINCT FROM 'OBJECT'
