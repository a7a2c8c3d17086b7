SELECT msg_partition, msg_offset, arrived_at,
       CASE WHEN value IS NULL THEN 'no_value'
            WHEN try(decode(value)) IS NULL THEN 'not_utf8'
            WHEN json_valid(try(decode(value))) THEN 'not_object'
            ELSE 'malformed'
       END AS reason,
       octet_length(value)::INTEGER AS size_bytes
FROM topic_messages
ANTI JOIN topic_objects USING (msg_partition, msg_offset)
