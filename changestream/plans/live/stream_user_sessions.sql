WITH spaced AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS pause_ms
    FROM timed_events
    WHERE "user" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY "user" ORDER BY "timestamp") AS session_no
    FROM spaced
)
SELECT "user", min(event_time) AS session_start, max(event_time) AS last_event, count(*) AS change_count,
       count(*) FILTER (is_bot) AS bot_edits
FROM numbered
GROUP BY "user", session_no
HAVING max("timestamp") + 1860000 <= (SELECT max("timestamp") FROM spaced)
