-- The data lines of the feed, with the JSON type of each payload; null if it is no JSON.
SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind
FROM (
    SELECT line_id, connection_id, received_at, regexp_replace(substr(value, 6), '^\s+|\s+$', '', 'g') AS payload
    FROM feed_lines
    WHERE starts_with(value, 'data:')
)
