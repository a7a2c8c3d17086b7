SELECT arrival_id, row_key,
       '{"Row":[{"key":"' || to_base64(encode(row_key)) || '","Cell":[' || array_to_string(
           list_transform(
               ['id', 'type', 'title', 'user', 'bot', 'namespace', 'timestamp'],
               lambda name, i: '{"column":"' || to_base64(encode('event:' || name)) || '","$":"'
                   || to_base64(encode([id, type, title, "user", bot, namespace, "timestamp"][i])) || '"}'
           ),
           ','
       ) || ']}]}' AS document
FROM event_records
