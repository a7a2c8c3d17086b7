WITH judged AS (
    SELECT line_id, kind IS NOT DISTINCT FROM 'OBJECT' AS good,
           row_number() OVER (PARTITION BY payload ORDER BY received_at, line_id) > 1 AS seen_before
    FROM feed_payloads
), spaced AS (
    SELECT *,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
               PARTITION BY connection_id ORDER BY received_at, line_id
           ) AS silence_us
    FROM feed_lines
)
SELECT connection_id, min(received_at) AS opened_at, max(received_at) AS closed_at, count(*) AS line_count,
       count(*) FILTER (good) AS good_payloads,
       count(*) FILTER (NOT good) AS bad_payloads,
       count(*) FILTER (good AND seen_before) AS resent_payloads,
       coalesce(max(silence_us), 0) // 1000 AS longest_silence_ms
FROM spaced
LEFT JOIN judged USING (line_id)
GROUP BY connection_id
