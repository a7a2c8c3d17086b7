WITH days AS (
    SELECT epoch_us(arrived_at) // 86400000000 AS day_no,
           max(max("timestamp")) OVER (ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_before
    FROM change_events
    GROUP BY day_no
)
SELECT window_start, window_end, namespace,
       count(*) FILTER (latest_before IS NULL OR start_ms + 120000 > latest_before) AS change_count,
       count(*) FILTER (start_ms + 120000 <= latest_before) AS dropped_count
FROM event_windows
JOIN days ON day_no = epoch_us(arrived_at) // 86400000000
WHERE start_ms + 120000 <= (SELECT max("timestamp") FROM change_events)
GROUP BY ALL
