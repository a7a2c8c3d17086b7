WITH sourced AS (
    SELECT *, epoch_us(arrived_at) // 1000 AS arrived_ms,
           CASE WHEN "timestamp" BETWEEN 0 AND 99999999999 THEN 'seconds'
                WHEN "timestamp" BETWEEN 100000000000 AND 253402300799999 THEN 'milliseconds'
                ELSE 'arrival'
           END AS time_source,
           CASE time_source
               WHEN 'seconds' THEN "timestamp" * 1000 WHEN 'milliseconds' THEN "timestamp" ELSE arrived_ms
           END AS ms
    FROM change_events
)
SELECT arrival_id, time_source, epoch_ms(ms) AS event_time, arrived_ms - ms AS lag_ms
FROM sourced
