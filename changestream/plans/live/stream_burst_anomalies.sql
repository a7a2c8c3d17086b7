SELECT "user", epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end,
       count(*) AS user_edit_count, true AS anomaly
FROM (SELECT "user", minute_ms AS start_ms FROM timed_topic_events)
WHERE start_ms + 120000 <= (SELECT max("timestamp") FROM topic_events)
GROUP BY "user", start_ms
HAVING count(*) > 5
