SELECT msg_partition,
       lag(msg_offset) OVER own + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER own - 1 AS missing_count,
       lag(arrived_at) OVER own AS before_at,
       arrived_at AS after_at
FROM topic_messages
WINDOW own AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
