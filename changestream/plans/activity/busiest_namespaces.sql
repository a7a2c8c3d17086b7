SELECT window_start, window_end, namespace, label AS namespace_label, description, type AS namespace_type,
       change_count,
       (rank() OVER (PARTITION BY window_start ORDER BY change_count DESC))::INTEGER AS activity_rank,
       row_number() OVER (ORDER BY window_start DESC, change_count DESC, namespace NULLS LAST) AS report_position
FROM (SELECT window_start, window_end, namespace, count(*) AS change_count FROM event_windows GROUP BY ALL)
LEFT JOIN namespace_labels USING (namespace)
