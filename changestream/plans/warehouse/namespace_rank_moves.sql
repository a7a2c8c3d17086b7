WITH settled AS (
    SELECT window_start, namespace, max(change_count) AS change_count FROM flat_counts GROUP BY ALL
), ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY window_start ORDER BY change_count DESC))::INTEGER AS activity_rank,
           change_count / nullif(sum(change_count) OVER (PARTITION BY window_start), 0) AS window_share
    FROM settled
)
SELECT *,
       CASE WHEN epoch_us(window_start) - epoch_us(lag(window_start) OVER own) = 30e6
            THEN lag(activity_rank) OVER own
       END AS previous_rank,
       previous_rank - activity_rank AS rank_gain
FROM ranked
WINDOW own AS (PARTITION BY namespace ORDER BY window_start)
