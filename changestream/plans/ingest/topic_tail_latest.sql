SELECT msg_partition, msg_offset, arrived_at, try(decode(value)) AS message
FROM topic_messages
WHERE arrived_at >= (SELECT min(arrived_at) FROM topic_messages) + INTERVAL 6 HOUR
