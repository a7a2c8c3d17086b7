WITH rules AS (
    SELECT window_seconds, unnest([3, 5, 10, 20, 50]) AS threshold
    FROM (SELECT unnest([30, 60, 300]) AS window_seconds)
), windows AS (
    SELECT seconds, coalesce('user ' || "user", 'nobody') AS who, count(*) AS n, bool_or(is_bot) AS has_bot
    FROM (SELECT *, unnest([30, 60, 300]) AS seconds FROM timed_events)
    GROUP BY seconds, "user", floor("timestamp" / (seconds * 1000))
)
SELECT window_seconds, threshold, count(n) AS flagged_windows, count(DISTINCT who) AS flagged_users,
       coalesce(sum(n), 0)::BIGINT AS flagged_events, count(*) FILTER (NOT has_bot) AS human_windows
FROM rules
LEFT JOIN windows ON seconds = window_seconds AND n > threshold
GROUP BY window_seconds, threshold
