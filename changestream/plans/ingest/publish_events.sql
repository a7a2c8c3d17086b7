SELECT arrival_id,
       to_json(struct_pack(id, type, title, "user", bot, namespace, "timestamp"))::VARCHAR AS value,
       id, type, title, "user", bot, namespace, "timestamp"
FROM change_events
