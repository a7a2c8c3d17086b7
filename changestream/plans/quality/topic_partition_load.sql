WITH lagged AS (
    SELECT date_trunc('hour', m.arrived_at AT TIME ZONE 'UTC') AS hour_start, msg_partition, value,
           e.arrived_at IS NULL AS is_unreadable,
           CASE WHEN "timestamp" >= 100000000000 THEN epoch_us(m.arrived_at) // 1000 - "timestamp" END AS lag_ms
    FROM topic_messages m
    LEFT JOIN topic_events e USING (msg_partition, msg_offset)
)
SELECT hour_start, msg_partition, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       count(*) FILTER (is_unreadable) AS unreadable,
       count(*) FILTER (lag_ms > 60000) AS late_events,
       max(lag_ms) AS max_lag_ms,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share
FROM lagged
GROUP BY hour_start, msg_partition
