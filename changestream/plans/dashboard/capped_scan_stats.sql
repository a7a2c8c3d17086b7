SELECT (SELECT coalesce(sum(try_cast(change_count AS BIGINT)), 0)::BIGINT FROM count_rows) AS total_edits,
       count(*) AS total_events,
       count(*) FILTER (bot = 'true') AS bot_edits,
       count(*) FILTER (bot IS DISTINCT FROM 'true') AS human_edits
FROM (SELECT bot FROM raw_rows ORDER BY row_key LIMIT 100)
