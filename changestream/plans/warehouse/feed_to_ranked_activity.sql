WITH objects AS MATERIALIZED (
    SELECT payload AS body FROM feed_payloads WHERE kind = 'OBJECT'
), typed AS (
    SELECT CASE WHEN json_type(body, '$.namespace') LIKE '%BIGINT' THEN try_cast(body ->> '$.namespace' AS BIGINT) END
               AS namespace,
           CASE WHEN json_type(body, '$.timestamp') LIKE '%BIGINT' THEN try_cast(body ->> '$.timestamp' AS BIGINT) END
               AS ms
    FROM objects
), closed AS (
    SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end, namespace,
           count(*) AS change_count
    FROM (SELECT namespace, ms - (ms % 30000 + 30000) % 30000 - unnest([0, 30000]) AS start_ms FROM typed)
    WHERE start_ms + 120000 <= (SELECT max(ms) FROM typed)
    GROUP BY ALL
)
SELECT window_start, window_end, namespace, label AS namespace_label, description, type AS namespace_type,
       change_count,
       (rank() OVER (PARTITION BY window_start ORDER BY change_count DESC))::INTEGER AS activity_rank
FROM closed
LEFT JOIN namespace_labels USING (namespace)
