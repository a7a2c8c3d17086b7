WITH counted AS (
    SELECT "user", event_time,
           count(*) OVER (PARTITION BY "user" ORDER BY "timestamp" RANGE 59999 PRECEDING) AS rolling,
           count(*) OVER (PARTITION BY "user", minute_ms) AS fixed
    FROM timed_events
    WHERE "user" IS NOT NULL
)
SELECT "user", max(rolling) AS rolling_peak, first(event_time ORDER BY rolling DESC, event_time) AS peak_at,
       max(fixed) AS fixed_peak, max(fixed) <= 5 AS missed
FROM counted
GROUP BY "user"
HAVING max(rolling) > 5
