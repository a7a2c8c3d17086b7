WITH minutes AS (
    SELECT namespace, minute_ms, count(*) AS n FROM timed_events GROUP BY ALL
), grid AS (
    SELECT namespace, event_day, epoch_ms(event_day) + 60000 * unnest(range(1440)) AS minute_ms
    FROM (SELECT DISTINCT namespace, event_time::DATE AS event_day FROM timed_events)
), filled AS (
    SELECT grid.*, coalesce(n, 0) AS change_count
    FROM grid
    LEFT JOIN minutes m ON m.namespace IS NOT DISTINCT FROM grid.namespace AND m.minute_ms = grid.minute_ms
)
SELECT namespace, epoch_ms(minute_ms) AS minute_start, change_count,
       sum(change_count) OVER (PARTITION BY namespace ORDER BY minute_ms RANGE 840000 PRECEDING) / 15
           AS moving_average,
       (sum(change_count) OVER (PARTITION BY namespace, event_day ORDER BY minute_ms))::BIGINT AS day_total
FROM filled
