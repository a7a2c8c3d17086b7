SELECT row_key, id, type, title, "user", bot, namespace, "timestamp"
FROM raw_rows
ORDER BY try_cast("timestamp" AS BIGINT) DESC NULLS LAST, row_key
LIMIT 50
