SELECT date_trunc('hour', event_time) AS hour_start, namespace,
       coalesce(label, 'NS:' || namespace, 'NS:unknown') AS label,
       count(*) FILTER (is_bot) AS bot_edits, count(*) FILTER (NOT is_bot) AS human_edits,
       avg(is_bot::INTEGER) AS bot_share
FROM timed_events
LEFT JOIN namespace_labels USING (namespace)
GROUP BY 1, 2, 3
