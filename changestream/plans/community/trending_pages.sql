WITH hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, namespace, title, count(DISTINCT "user") AS editors
    FROM timed_events
    WHERE NOT is_bot AND "user" IS NOT NULL AND title IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT h.*, coalesce(p.editors, 0) AS previous_editors, h.editors - coalesce(p.editors, 0) AS gain
    FROM hourly h
    LEFT JOIN hourly p ON p.title = h.title AND p.namespace IS NOT DISTINCT FROM h.namespace
        AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, (row_number() OVER ranking)::INTEGER AS position, namespace, title, editors,
       previous_editors, gain
FROM compared
WHERE gain > 0
WINDOW ranking AS (PARTITION BY hour_start ORDER BY gain DESC, title, namespace NULLS LAST)
QUALIFY row_number() OVER ranking <= 10
