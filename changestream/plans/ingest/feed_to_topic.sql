SELECT line_id, received_at, payload AS value,
       CASE WHEN json_type(payload, '$.title') = 'VARCHAR' THEN payload ->> '$.title' END AS title
FROM feed_payloads
WHERE kind = 'OBJECT'
