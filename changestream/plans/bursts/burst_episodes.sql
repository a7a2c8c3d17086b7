WITH windows AS (
    SELECT "user", window_start, max(window_end) AS window_end, max(user_edit_count) AS n,
           epoch_us(window_start) - lag(epoch_us(window_start)) OVER (PARTITION BY "user" ORDER BY window_start)
               AS step_us
    FROM archived_anomalies
    WHERE anomaly AND "user" IS NOT NULL
    GROUP BY "user", window_start
), numbered AS (
    SELECT *, count(*) FILTER (step_us > 60e6) OVER (PARTITION BY "user" ORDER BY window_start) AS episode
    FROM windows
)
SELECT "user", min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS flagged_windows,
       sum(n)::BIGINT AS total_edits, max(n) AS peak_edits_per_min
FROM numbered
GROUP BY "user", episode
