SELECT "user", max(user_edit_count) AS peak_edits_per_min, count(*) AS flagged_windows,
       min(window_start) AS first_flagged, max(window_start) AS last_flagged
FROM archived_anomalies
GROUP BY "user"
ORDER BY peak_edits_per_min DESC, "user" NULLS LAST
LIMIT 20
