WITH closed AS (
    SELECT start_ms, namespace, count(*) AS change_count,
           lead(start_ms) OVER (PARTITION BY namespace ORDER BY start_ms) AS replaced_ms
    FROM (SELECT namespace, slide_ms - unnest([0, 30000]) AS start_ms FROM timed_topic_events)
    WHERE start_ms + 120000 <= (SELECT max("timestamp") FROM topic_events)
    GROUP BY start_ms, namespace
), bars AS (
    SELECT row_number() OVER (ORDER BY change_count DESC, namespace NULLS LAST) AS place,
           coalesce(label, 'NS:' || namespace, 'NS:unknown') AS item, change_count
    FROM closed
    LEFT JOIN namespace_labels USING (namespace)
    WHERE replaced_ms IS NULL
), points AS (
    SELECT row_number() OVER (ORDER BY point_ms) AS place, strftime(epoch_ms(point_ms), '%H:%M:%S') AS item,
           sum(change_count)::BIGINT AS total
    FROM (SELECT DISTINCT start_ms AS point_ms FROM closed ORDER BY 1 DESC LIMIT 20)
    JOIN closed ON start_ms <= point_ms AND (replaced_ms IS NULL OR point_ms < replaced_ms)
    GROUP BY point_ms
), feed AS (
    SELECT row_number() OVER (ORDER BY millis DESC NULLS LAST, row_key) AS place, row_key, millis
    FROM (
        SELECT row_key, try_cast(regexp_extract("timestamp", '^[+-]?[0-9]+$') AS BIGINT) AS millis FROM topic_records
    )
)
SELECT 'chart' AS panel, place::INTEGER AS position, item, change_count AS value FROM bars WHERE place <= 8
UNION ALL SELECT 'rate', place::INTEGER, item, total FROM points
UNION ALL SELECT 'feed', place::INTEGER, row_key, millis FROM feed WHERE place <= 20
