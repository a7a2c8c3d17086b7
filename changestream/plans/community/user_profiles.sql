WITH own AS (
    SELECT *,
           "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS gap,
           count(*) OVER (PARTITION BY "user", minute_ms) AS in_minute,
           count(namespace) OVER (PARTITION BY "user", namespace) AS in_namespace
    FROM timed_events
    WHERE "user" IS NOT NULL
)
SELECT "user", count(*) AS total_events, count(*) FILTER (is_bot) AS bot_edits,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT (namespace, title)) FILTER (title IS NOT NULL) AS distinct_pages,
       first(namespace ORDER BY in_namespace DESC, namespace) AS main_namespace,
       max(in_minute) AS peak_edits_per_min,
       count(DISTINCT minute_ms) FILTER (in_minute > 5) AS flagged_windows,
       median(gap)::DOUBLE AS median_gap_ms
FROM own
GROUP BY "user"
