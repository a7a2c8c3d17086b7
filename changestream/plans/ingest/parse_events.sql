SELECT msg_partition, msg_offset, e.arrived_at IS NOT NULL AS parsed,
       id, type, title, "user", bot, namespace, "timestamp", epoch_ms("timestamp") AS event_time
FROM topic_messages
LEFT JOIN topic_events e USING (msg_partition, msg_offset)
