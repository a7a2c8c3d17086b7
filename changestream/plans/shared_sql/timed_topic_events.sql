-- The topic's events that have a time, with its clock minute and half minute in epoch milliseconds.
SELECT *,
       "timestamp" - ("timestamp" % 60000 + 60000) % 60000 AS minute_ms,
       "timestamp" - ("timestamp" % 30000 + 30000) % 30000 AS slide_ms
FROM topic_events
WHERE "timestamp" IS NOT NULL
