WITH counted AS (
    SELECT event_time::DATE AS event_day, namespace, "user", count(*) AS change_count,
           count(*) FILTER (is_bot) AS bot_edits
    FROM timed_events
    WHERE "user" IS NOT NULL
    GROUP BY ALL
)
SELECT event_day, namespace, (row_number() OVER ranking)::INTEGER AS position, "user", change_count, bot_edits,
       sum(change_count) OVER ranking / sum(change_count) OVER (PARTITION BY event_day, namespace)
           AS cumulative_share
FROM counted
WINDOW ranking AS (PARTITION BY event_day, namespace ORDER BY change_count DESC, "user")
QUALIFY row_number() OVER ranking <= 10
