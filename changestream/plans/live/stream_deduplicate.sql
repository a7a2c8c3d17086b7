SELECT DISTINCT id, type, title, "user", bot, namespace, "timestamp"
FROM timed_events
