-- The last raw record of each row key on the topic.
SELECT 'NS' || namespace || '_' || "timestamp" || '_' || id AS row_key,
       id, type, title, "user", bot, namespace, "timestamp"
FROM (
    SELECT msg_partition, msg_offset, arrived_at,
           coalesce(body ->> '$.id', '') AS id,
           coalesce(body ->> '$.type', '') AS type,
           coalesce(body ->> '$.title', '') AS title,
           coalesce(body ->> '$.user', '') AS "user",
           coalesce(body ->> '$.bot', 'false') AS bot,
           coalesce(body ->> '$.namespace', '0') AS namespace,
           coalesce(body ->> '$.timestamp', (epoch_us(arrived_at) // 1000)::VARCHAR) AS "timestamp"
    FROM topic_objects
)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1
