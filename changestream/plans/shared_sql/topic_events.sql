-- The typed events on the topic.
SELECT msg_partition, msg_offset, arrived_at,
       CASE WHEN json_type(body, '$.id') LIKE '%BIGINT' THEN try_cast(body ->> '$.id' AS BIGINT) END AS id,
       body ->> '$.type' AS type,
       body ->> '$.title' AS title,
       body ->> '$.user' AS "user",
       body ->> '$.bot' AS bot,
       CASE WHEN json_type(body, '$.namespace') LIKE '%BIGINT' THEN try_cast(body ->> '$.namespace' AS BIGINT) END
           AS namespace,
       CASE WHEN json_type(body, '$.timestamp') LIKE '%BIGINT' THEN try_cast(body ->> '$.timestamp' AS BIGINT) END
           AS "timestamp"
FROM topic_objects
