-- The topic messages whose value is a JSON object in UTF-8.
SELECT *
FROM (
    SELECT msg_partition, msg_offset, arrived_at,
           CASE WHEN json_type(try_cast(try(decode(value)) AS JSON)) = 'OBJECT' THEN decode(value) END AS body
    FROM topic_messages
)
WHERE body IS NOT NULL
