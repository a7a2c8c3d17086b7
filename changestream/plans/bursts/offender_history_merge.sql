WITH flags AS (
    SELECT "user", window_start AT TIME ZONE 'UTC' AS window_start, user_edit_count AS n, 'past' AS origin
    FROM archived_anomalies
    WHERE anomaly
    UNION ALL
    SELECT "user", epoch_ms(minute_ms), count(*), 'new'
    FROM timed_events
    GROUP BY "user", minute_ms
    HAVING count(*) > 5
)
SELECT "user", max(n) AS peak_edits_per_min, count(DISTINCT window_start) AS flagged_windows,
       min(window_start) AS first_flagged, max(window_start) AS last_flagged,
       CASE WHEN count(DISTINCT origin) = 2 THEN 'returning' ELSE min(origin) END AS status
FROM flags
WHERE "user" IS NOT NULL
GROUP BY "user"
