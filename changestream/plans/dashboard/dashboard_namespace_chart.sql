WITH latest AS (
    SELECT try_cast(c.namespace AS BIGINT) AS namespace, coalesce(try_cast(c.change_count AS BIGINT), 0) AS n
    FROM count_rows c
    QUALIFY row_number() OVER (
        PARTITION BY try_cast(c.namespace AS BIGINT) ORDER BY window_start DESC NULLS LAST, row_key
    ) = 1
)
SELECT (row_number() OVER (ORDER BY n DESC, namespace NULLS LAST))::INTEGER AS position,
       namespace,
       coalesce(label, 'NS:' || namespace, 'NS:unknown') AS label,
       n AS change_count,
       (sum(n) OVER ())::BIGINT AS latest_total
FROM latest
LEFT JOIN namespace_labels USING (namespace)
ORDER BY 1
LIMIT 8
