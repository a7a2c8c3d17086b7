SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
       member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
       END AS json_type,
       count(*) AS messages,
       min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen,
       member.key IN ('id', 'type', 'title', 'user', 'bot', 'namespace', 'timestamp') AS declared
FROM topic_objects, json_each(body) AS member
GROUP BY ALL
