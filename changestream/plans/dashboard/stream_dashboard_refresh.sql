WITH cards AS (
    SELECT 'total_edits' AS metric, count(*) AS value
    FROM (SELECT slide_ms - unnest([0, 30000]) AS start_ms FROM timed_topic_events)
    WHERE start_ms + 120000 <= (SELECT max("timestamp") FROM topic_events)
    UNION ALL SELECT 'total_events', count(*) FROM topic_records
    UNION ALL SELECT 'bot_edits', count(*) FROM topic_records WHERE bot = 'true'
    UNION ALL SELECT 'human_edits', count(*) FROM topic_records WHERE bot <> 'true'
)
SELECT metric, value, format('{:,}', value) AS display
FROM cards
