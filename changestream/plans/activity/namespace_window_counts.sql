SELECT window_start, window_end, namespace, count(*) AS change_count
FROM event_windows
GROUP BY ALL
