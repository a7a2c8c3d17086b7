WITH minutes AS (
    SELECT namespace, minute_ms, count(*) AS n FROM timed_events GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(n) OVER hour_before, 0) AS total, coalesce(sum(n * n) OVER hour_before, 0) AS squares
    FROM minutes
    WINDOW hour_before AS (
        PARTITION BY namespace ORDER BY minute_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING
    )
)
SELECT namespace, epoch_ms(minute_ms) AS window_start, n AS change_count,
       total / 60 AS baseline_mean, sqrt(60 * squares - total * total) / 60 AS baseline_stddev
FROM compared
WHERE n > 5 AND 60 * n > total AND (60 * n - total) * (60 * n - total) > 9 * (60 * squares - total * total)
