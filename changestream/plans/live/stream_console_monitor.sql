WITH days AS (
    SELECT arrived_at::DATE AS arrival_day, count(*) AS messages,
           max(max("timestamp")) OVER (ORDER BY arrival_day) - 60000 AS closed_ms
    FROM topic_messages
    LEFT JOIN topic_events USING (msg_partition, msg_offset, arrived_at)
    GROUP BY arrival_day
), counted AS (
    SELECT namespace, "user", start_ms, closing_day
    FROM (
        SELECT *, (SELECT min(arrival_day) FROM days WHERE closed_ms >= start_ms + 60000) AS closing_day
        FROM (SELECT *, slide_ms - unnest([0, 30000]) AS start_ms FROM timed_topic_events)
    )
    WHERE closing_day >= arrived_at::DATE
), emitted AS (
    SELECT 'counts' AS dataset, closing_day AS arrival_day, count(*) AS events
    FROM counted
    GROUP BY closing_day, start_ms, namespace
    UNION ALL
    SELECT 'anomalies', closing_day, count(*)
    FROM counted
    WHERE start_ms % 60000 = 0
    GROUP BY closing_day, start_ms, "user"
    HAVING count(*) > 5
)
SELECT dataset, arrival_day, messages, epoch_ms(closed_ms) AS closed_until,
       count(events) AS emitted_rows, coalesce(sum(events), 0)::BIGINT AS emitted_events
FROM (SELECT *, unnest(['counts', 'anomalies']) AS dataset FROM days)
LEFT JOIN emitted USING (dataset, arrival_day)
GROUP BY ALL
