WITH steps AS (
    SELECT window_start AS last_before,
           lead(window_start) OVER (ORDER BY window_start) AS first_after,
           row_number() OVER (ORDER BY window_start) AS n
    FROM (SELECT DISTINCT window_start FROM flat_counts)
)
SELECT last_before, first_after,
       ceil((epoch_us(first_after) - epoch_us(last_before)) / 30e6)::BIGINT - 1 AS missing_windows,
       n - lag(n, 1, 0) OVER (ORDER BY n) AS run_windows
FROM steps
WHERE epoch_us(first_after) - epoch_us(last_before) > 30e6
