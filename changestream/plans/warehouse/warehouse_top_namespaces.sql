SELECT namespace, sum(change_count)::BIGINT AS total_edits
FROM archived_counts
GROUP BY namespace
ORDER BY total_edits DESC, namespace NULLS LAST
LIMIT 10
