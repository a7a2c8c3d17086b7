WITH comebacks AS (
    SELECT *, lag("user") OVER page AS rival
    FROM (
        SELECT DISTINCT namespace, title, "user", event_time
        FROM timed_events
        WHERE type = 'edit' AND "user" IS NOT NULL AND title IS NOT NULL
    )
    WINDOW page AS (PARTITION BY namespace, title ORDER BY event_time, "user")
    QUALIFY lag("user", 2) OVER page = "user" AND rival <> "user"
        AND event_time <= lag(event_time, 2) OVER page + INTERVAL 60 MINUTE
)
SELECT namespace, title, least("user", rival) AS user_a, greatest("user", rival) AS user_b,
       count(*) AS comebacks, min(event_time) AS first_at, max(event_time) AS last_at
FROM comebacks
GROUP BY ALL
HAVING count(*) >= 3
