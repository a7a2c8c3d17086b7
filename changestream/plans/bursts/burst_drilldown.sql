WITH bursts AS (
    SELECT "user", minute_ms, count(*) AS user_edit_count, count(*) FILTER (is_bot) AS bot_edits
    FROM timed_events
    WHERE "user" IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 5
), top_pages AS (
    SELECT "user", minute_ms, namespace, title, count(*) AS n,
           count(*) OVER (PARTITION BY "user", minute_ms) AS page_count
    FROM timed_events
    WHERE title IS NOT NULL
    GROUP BY "user", minute_ms, namespace, title
    QUALIFY row_number() OVER (PARTITION BY "user", minute_ms ORDER BY n DESC, title, namespace NULLS LAST) = 1
)
SELECT "user", epoch_ms(minute_ms) AS window_start, user_edit_count, bot_edits,
       coalesce(page_count, 0) AS distinct_pages, namespace AS top_namespace, title AS top_title,
       n AS top_page_edits, label AS top_label
FROM bursts
LEFT JOIN top_pages USING ("user", minute_ms)
LEFT JOIN namespace_labels USING (namespace)
