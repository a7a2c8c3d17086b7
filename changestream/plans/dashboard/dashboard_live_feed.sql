SELECT (row_number() OVER (ORDER BY try_cast("timestamp" AS BIGINT) DESC NULLS LAST, row_key))::INTEGER AS position,
       row_key,
       strftime(epoch_ms(try_cast("timestamp" AS BIGINT)), '%H:%M:%S') AS clock,
       coalesce(title, '') AS title,
       coalesce("user", '') AS "user",
       coalesce(label, 'NS:' || try_cast(r.namespace AS BIGINT), 'NS:unknown') AS namespace_label,
       coalesce(r.type, '') AS type,
       CASE WHEN bot = 'true' THEN 'Bot' ELSE 'Human' END AS author
FROM raw_rows r
LEFT JOIN namespace_labels l ON l.namespace = try_cast(r.namespace AS BIGINT)
ORDER BY 1
LIMIT 20
