WITH writes AS (
    SELECT namespace, window_start AT TIME ZONE 'UTC' AS window_start,
           window_end AT TIME ZONE 'UTC' AS window_end, change_count, 'archive' AS origin
    FROM flat_counts
    UNION ALL
    SELECT namespace, window_start, window_end, count(*), 'stream'
    FROM event_windows
    WHERE start_ms + 120000 <= (SELECT max("timestamp") FROM change_events)
    GROUP BY namespace, window_start, window_end
)
SELECT *
FROM writes
QUALIFY row_number() OVER (
    PARTITION BY namespace, window_start ORDER BY origin = 'stream' DESC, change_count DESC, window_end DESC
) = 1
