SELECT CASE grouping(event_day, event_hour, namespace_type)
           WHEN 0 THEN 'hour_type' WHEN 2 THEN 'day_type' WHEN 3 THEN 'day' WHEN 6 THEN 'type' ELSE 'all'
       END AS level,
       event_day, event_hour, namespace_type,
       count(*) AS total_events,
       count(*) FILTER (is_bot) AS bot_edits,
       count(*) FILTER (NOT is_bot) AS human_edits,
       count(DISTINCT "user") AS distinct_users
FROM (
    SELECT event_time::DATE AS event_day, hour(event_time)::INTEGER AS event_hour,
           coalesce(l.type, 'unknown') AS namespace_type, is_bot, "user"
    FROM timed_events
    LEFT JOIN namespace_labels l USING (namespace)
)
GROUP BY GROUPING SETS (
    (event_day, event_hour, namespace_type), (event_day, namespace_type), (event_day), (namespace_type), ()
)
HAVING count(*) > 0
