SELECT window_start, window_end, namespace, label AS namespace_label, description, type AS namespace_type,
       change_count,
       (rank() OVER (PARTITION BY window_start ORDER BY change_count DESC))::INTEGER AS activity_rank
FROM flat_counts
LEFT JOIN namespace_labels USING (namespace)
