SELECT hour_start, namespace, sum(n)::BIGINT AS change_count, count(*) AS active_minutes, max(n) AS peak_count,
       epoch_ms(first(minute_ms ORDER BY n DESC, minute_ms)) AS peak_minute
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, namespace, minute_ms, count(*) AS n
    FROM timed_events
    GROUP BY ALL
)
WHERE hour_start + INTERVAL 61 MINUTE <= (SELECT max(event_time) FROM timed_events)
GROUP BY hour_start, namespace
