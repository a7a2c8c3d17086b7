WITH backfill_days AS (
    SELECT DISTINCT event_time::DATE FROM timed_events
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       namespace, change_count, false AS recounted
FROM flat_counts c
WHERE (c.window_start AT TIME ZONE 'UTC')::DATE NOT IN (FROM backfill_days)
UNION ALL
SELECT window_start, window_end, namespace, count(*), true
FROM event_windows
WHERE window_start::DATE IN (FROM backfill_days)
GROUP BY window_start, window_end, namespace
