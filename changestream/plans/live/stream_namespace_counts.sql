SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end, namespace,
       count(*) AS change_count
FROM (SELECT namespace, slide_ms - unnest([0, 30000]) AS start_ms FROM timed_topic_events)
WHERE start_ms + 120000 <= (SELECT max("timestamp") FROM topic_events)
GROUP BY ALL
