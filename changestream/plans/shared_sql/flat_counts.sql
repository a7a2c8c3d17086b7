-- The archived counts with flat window bounds.
SELECT time_window.start AS window_start, time_window."end" AS window_end, namespace, change_count
FROM archived_counts
