SELECT window_start, window_end, namespace, max(change_count) AS change_count, count(*) AS copies,
       count(DISTINCT change_count) > 1 AS conflicting
FROM flat_counts
GROUP BY window_start, window_end, namespace
