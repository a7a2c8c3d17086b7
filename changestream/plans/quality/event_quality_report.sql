WITH judged AS (
    SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
           id IS NULL AS missing_id,
           namespace IS NULL AS missing_namespace,
           "timestamp" IS NULL AS missing_timestamp,
           coalesce("user", '') = '' AS missing_user,
           coalesce(title, '') = '' AS missing_title,
           coalesce(bot, '') NOT IN ('true', 'false') AS odd_bot,
           coalesce("timestamp" < 100000000000, false) AS not_milliseconds,
           row_number() OVER (
               PARTITION BY id, type, title, "user", bot, namespace, "timestamp" ORDER BY arrived_at, arrival_id
           ) > 1 AS "repeat"
    FROM change_events
)
SELECT arrival_day, rule, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows,
       failed_rows / checked_rows AS failed_share
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE arrival_day) INTO NAME rule VALUE failed)
GROUP BY arrival_day, rule
