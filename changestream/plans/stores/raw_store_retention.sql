SELECT namespace::BIGINT AS namespace,
       count(*) AS writes,
       count(*) - count(DISTINCT row_key) AS overwritten,
       count(DISTINCT row_key) FILTER (ms < cutoff) AS expired,
       count(DISTINCT row_key) FILTER (ms >= cutoff) AS kept,
       epoch_ms(min(ms) FILTER (ms >= cutoff)) AS oldest_kept
FROM (
    SELECT *, "timestamp"::BIGINT AS ms, max(epoch_us(arrived_at) // 1000) OVER () - 48 * 3600000 AS cutoff
    FROM event_records
)
GROUP BY 1
