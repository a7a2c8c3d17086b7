WITH RECURSIVE bursts AS (
    SELECT "user", minute_ms, count(*) AS user_edit_count,
           row_number() OVER (PARTITION BY "user" ORDER BY minute_ms) AS burst_no
    FROM timed_events
    WHERE "user" IS NOT NULL
      AND minute_ms + 120000 <= (SELECT max("timestamp") FROM change_events WHERE "user" IS NOT NULL)
    GROUP BY "user", minute_ms
    HAVING count(*) > 5
), alerts AS (
    SELECT "user", minute_ms, burst_no, 1::BIGINT AS alert_no, 0::BIGINT AS muted_before
    FROM bursts
    WHERE burst_no = 1
    UNION ALL
    SELECT a."user", min(b.minute_ms), min(b.burst_no), a.alert_no + 1, min(b.burst_no) - a.burst_no - 1
    FROM alerts a
    JOIN bursts b ON b."user" = a."user" AND b.minute_ms >= a.minute_ms + 600000
    GROUP BY a."user", a.alert_no, a.burst_no
)
SELECT "user", epoch_ms(minute_ms) AS window_start, user_edit_count, alert_no, muted_before
FROM alerts
JOIN bursts USING ("user", minute_ms)
