WITH delays AS (
    SELECT unnest([0, 10, 60, 300, 3600, 86400]) AS delay_seconds
), seen AS (
    SELECT "user", minute_ms,
           max("timestamp") OVER (
               ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS latest_before
    FROM timed_events
), user_minutes AS (
    SELECT delay_seconds, count(*) AS n,
           count(*) FILTER (minute_ms + 60000 + delay_seconds * 1000 <= latest_before) AS dropped
    FROM (SELECT *, unnest((SELECT list(delay_seconds) FROM delays)) AS delay_seconds FROM seen)
    GROUP BY delay_seconds, "user", minute_ms
)
SELECT delay_seconds,
       coalesce(sum(n), 0)::BIGINT AS timed_events,
       coalesce(sum(dropped), 0)::BIGINT AS dropped_events,
       count(*) FILTER (n > 5 AND n - dropped <= 5) AS lost_flags
FROM delays
LEFT JOIN user_minutes USING (delay_seconds)
GROUP BY delay_seconds
