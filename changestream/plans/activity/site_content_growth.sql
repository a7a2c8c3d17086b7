WITH changes AS (
    SELECT CASE WHEN json_type(body, '$.timestamp') LIKE '%BIGINT' THEN try_cast(body ->> '$.timestamp' AS BIGINT) END
               AS ms,
           CASE WHEN json_type(body, '$.meta.site') = 'VARCHAR' THEN body ->> '$.meta.site' END AS site,
           CASE WHEN (body ->> '$.bot') = 'true' THEN 'Bot' ELSE 'Human' END AS author,
           CASE WHEN json_type(body, '$.length.new') LIKE '%BIGINT' THEN try_cast(body ->> '$.length.new' AS BIGINT) END
           - CASE WHEN json_type(body, '$.length.old') LIKE '%BIGINT' THEN try_cast(body ->> '$.length.old' AS BIGINT)
                  WHEN coalesce(json_type(body, '$.length.old'), 'NULL') = 'NULL' THEN 0 END AS growth
    FROM topic_objects
)
SELECT epoch_ms(ms - (ms % 3600000 + 3600000) % 3600000) AS hour_start, site, author,
       count(*) AS change_count,
       count(growth) AS sized_changes,
       coalesce(sum(growth) FILTER (growth > 0), 0)::BIGINT AS bytes_added,
       coalesce(sum(-growth) FILTER (growth < 0), 0)::BIGINT AS bytes_removed,
       coalesce(sum(growth), 0)::BIGINT AS net_bytes
FROM changes
WHERE ms IS NOT NULL
GROUP BY ALL
