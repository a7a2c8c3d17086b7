SELECT "user", epoch_ms(minute_ms) AS window_start, epoch_ms(minute_ms + 60000) AS window_end,
       count(*) AS user_edit_count, count(*) > 5 AS anomaly
FROM timed_events
GROUP BY "user", minute_ms
