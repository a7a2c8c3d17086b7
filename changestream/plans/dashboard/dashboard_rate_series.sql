WITH settled AS (
    SELECT window_start, namespace, max(change_count) AS change_count FROM flat_counts GROUP BY ALL
), points AS (
    SELECT window_start, sum(change_count)::BIGINT AS window_total,
           least(count(*) OVER (), 20) + 1 - row_number() OVER (ORDER BY window_start DESC) AS place
    FROM settled
    GROUP BY window_start
), spans AS (
    SELECT *, lead(window_start, 1, 'infinity') OVER (PARTITION BY namespace ORDER BY window_start) AS replaced_at
    FROM settled
)
SELECT p.window_start, sum(s.change_count)::BIGINT AS total, window_total,
       (CASE WHEN place > 0 THEN place END)::INTEGER AS chart_position
FROM points p
JOIN spans s ON s.window_start <= p.window_start AND p.window_start < s.replaced_at
GROUP BY p.window_start, window_total, place
