WITH members AS (
    SELECT "user", min(event_time)::DATE AS cohort_day,
           CASE WHEN bool_or(is_bot) THEN 'Bot' ELSE 'Human' END AS author
    FROM timed_events
    WHERE "user" IS NOT NULL
    GROUP BY "user"
), cohorts AS (
    SELECT cohort_day, author, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_day, author, (event_time::DATE - cohort_day)::INTEGER AS day_offset,
       count(DISTINCT "user") AS active_users, cohort_size, active_users / cohort_size AS retention
FROM timed_events
JOIN members USING ("user")
JOIN cohorts USING (cohort_day, author)
GROUP BY cohort_day, author, day_offset, cohort_size
