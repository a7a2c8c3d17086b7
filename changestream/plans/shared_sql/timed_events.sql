-- The events that have a time, with its UTC clock minute in epoch milliseconds.
SELECT *,
       epoch_ms("timestamp") AS event_time,
       "timestamp" - ("timestamp" % 60000 + 60000) % 60000 AS minute_ms,
       coalesce(bot = 'true', false) AS is_bot
FROM change_events
WHERE "timestamp" IS NOT NULL
