SELECT row_key, id, type, title, "user", bot, namespace, "timestamp"
FROM event_records
WHERE row_key >= 'NS0_1741046400000' AND row_key < 'NS0_1741132800000'
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY arrived_at DESC, arrival_id DESC) = 1
