-- Every timed event once for each of its two sliding windows.
SELECT *, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end
FROM (
    SELECT *, "timestamp" - ("timestamp" - minute_ms) % 30000 - unnest([0, 30000]) AS start_ms
    FROM timed_events
)
