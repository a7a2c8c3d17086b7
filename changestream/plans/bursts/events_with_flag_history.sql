WITH flags AS (
    SELECT "user", window_end, max(user_edit_count) AS n FROM archived_anomalies WHERE anomaly GROUP BY ALL
)
SELECT arrival_id, e."user", epoch_ms("timestamp") AS event_time, count(window_end) AS prior_flags,
       max(window_end) AS last_flag_end, arg_max(n, window_end) AS last_flag_count
FROM change_events e
LEFT JOIN flags f ON f."user" = e."user" AND epoch_us(window_end) <= "timestamp" * 1000
GROUP BY arrival_id, e."user", "timestamp"
