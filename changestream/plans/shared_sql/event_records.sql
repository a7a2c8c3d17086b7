-- One raw record per delivered event.
SELECT 'NS' || namespace || '_' || "timestamp" || '_' || id AS row_key, *
FROM (
    SELECT coalesce(id::VARCHAR, '') AS id,
           coalesce(type, '') AS type,
           coalesce(title, '') AS title,
           coalesce("user", '') AS "user",
           coalesce(bot, 'false') AS bot,
           coalesce(namespace, 0)::VARCHAR AS namespace,
           coalesce("timestamp", epoch_us(arrived_at) // 1000)::VARCHAR AS "timestamp",
           arrived_at,
           arrival_id
    FROM change_events
)
