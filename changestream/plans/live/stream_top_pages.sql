WITH counted AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, namespace, title,
           count(*) AS change_count
    FROM timed_events
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER ranking)::INTEGER AS position, namespace, title, change_count
FROM counted
WHERE window_start + INTERVAL 11 MINUTE <= (SELECT max(event_time) FROM timed_events WHERE title IS NOT NULL)
WINDOW ranking AS (PARTITION BY window_start ORDER BY change_count DESC, title, namespace NULLS LAST)
QUALIFY row_number() OVER ranking <= 5
