-- Brute force, for small tables only.
WITH RECURSIVE bursting AS (
    SELECT DISTINCT "user", minute_ms, namespace, title
    FROM timed_events
    WHERE "user" IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY "user", minute_ms) > 5
), links AS (
    SELECT DISTINCT a."user" AS one, b."user" AS other
    FROM bursting a
    JOIN bursting b ON a.minute_ms = b.minute_ms AND a.title = b.title
        AND a.namespace IS NOT DISTINCT FROM b.namespace AND a."user" <> b."user"
), connected AS (
    SELECT one, other FROM links
    UNION
    SELECT c.one, l.other FROM connected c JOIN links l ON l.one = c.other
)
SELECT one AS "user", min(other) AS group_id, count(*) AS group_size
FROM connected
GROUP BY one
