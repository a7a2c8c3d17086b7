WITH archived AS (
    SELECT window_start AT TIME ZONE 'UTC' AS start_at, namespace, max(change_count) AS n
    FROM flat_counts
    GROUP BY 1, 2
), stored AS (
    SELECT try_strptime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS start_at, try_cast(namespace AS BIGINT) AS namespace,
           max(CASE WHEN regexp_full_match(change_count, '[+-]?[0-9]+') THEN change_count::BIGINT ELSE 0 END) AS n
    FROM count_rows
    GROUP BY 1, 2
)
SELECT coalesce(a.start_at, s.start_at)::DATE AS window_day,
       count(*) FILTER (a.n = s.n) AS agreeing,
       count(*) FILTER (a.n <> s.n) AS differing,
       count(*) FILTER (s.n IS NULL) AS archive_only,
       count(*) FILTER (a.n IS NULL) AS store_only,
       max(abs(a.n - s.n)) AS largest_difference
FROM archived a
FULL JOIN stored s ON a.start_at = s.start_at AND a.namespace IS NOT DISTINCT FROM s.namespace
GROUP BY 1
