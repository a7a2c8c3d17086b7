SELECT row_key, id, type, title, "user", bot, namespace, "timestamp", count(*) OVER (PARTITION BY row_key) AS writes
FROM event_records
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY arrived_at DESC, arrival_id DESC) = 1
