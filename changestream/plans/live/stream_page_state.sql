SELECT namespace, title, count(*) OVER page AS change_count, min(event_time) OVER page AS first_changed,
       event_time AS last_changed, "user" AS last_user, type AS last_type
FROM timed_events
WHERE title IS NOT NULL
WINDOW page AS (PARTITION BY namespace, title)
QUALIFY row_number() OVER (page ORDER BY "timestamp" DESC, arrived_at DESC, arrival_id DESC) = 1
