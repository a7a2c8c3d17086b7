SELECT n.arrival_id AS new_arrival_id, e.arrival_id AS edit_arrival_id, namespace, title,
       n."user" AS creator, e."user" AS editor, n.event_time AS created_at,
       e."timestamp" - n."timestamp" AS delay_ms
FROM timed_events n
JOIN timed_events e USING (namespace, title)
WHERE n.type = 'new' AND e.type = 'edit' AND n."user" <> e."user" AND delay_ms BETWEEN 0 AND 600000
