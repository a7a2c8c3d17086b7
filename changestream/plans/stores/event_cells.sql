SELECT arrival_id, qualifier,
       to_base64(encode(row_key)) AS key_b64,
       to_base64(encode('event:' || qualifier)) AS column_b64,
       to_base64(encode(field)) AS value_b64
FROM event_records
UNPIVOT (field FOR qualifier IN (id, type, title, "user", bot, namespace, "timestamp"))
