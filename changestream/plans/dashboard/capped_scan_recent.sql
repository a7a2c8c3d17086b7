SELECT (row_number() OVER (ORDER BY try_cast("timestamp" AS BIGINT) DESC NULLS LAST, row_key))::INTEGER AS position,
       row_key, id, type, title, "user", bot, namespace, "timestamp"
FROM (SELECT * FROM raw_rows ORDER BY row_key LIMIT 50)
