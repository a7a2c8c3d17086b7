SELECT "user", window_start, window_end, user_edit_count, anomaly
FROM archived_anomalies
WHERE anomaly
ORDER BY window_start DESC, "user" NULLS LAST, user_edit_count DESC, window_end DESC
LIMIT 20
