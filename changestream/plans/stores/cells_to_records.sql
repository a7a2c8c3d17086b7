SELECT row_key, id, type, title, "user", bot, namespace, "timestamp"
FROM raw_rows
