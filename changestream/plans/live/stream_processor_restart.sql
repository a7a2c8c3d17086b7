WITH days AS (
    SELECT epoch_us(arrived_at) // 86400000000 AS day_no,
           max(max("timestamp")) OVER (ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_before
    FROM topic_events
    GROUP BY day_no
), counted AS (
    SELECT *, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end
    FROM (SELECT *, slide_ms - unnest([0, 30000]) AS start_ms FROM timed_topic_events)
    JOIN days ON day_no = epoch_us(arrived_at) // 86400000000
    WHERE (latest_before IS NULL OR start_ms + 120000 > latest_before)
      AND start_ms + 120000 <= (SELECT max("timestamp") FROM topic_events)
)
SELECT 'counts' AS dataset, window_start, window_end, namespace, NULL::VARCHAR AS "user", count(*) AS event_count
FROM counted
GROUP BY window_start, window_end, namespace
UNION ALL
SELECT 'anomalies', window_start, window_end, NULL, "user", count(*)
FROM counted
WHERE start_ms % 60000 = 0
GROUP BY window_start, window_end, "user"
HAVING count(*) > 5
