-- The distinct pages of each user.
SELECT DISTINCT "user", coalesce(namespace::VARCHAR, 'none') || '/' || title AS page
FROM change_events
WHERE "user" IS NOT NULL AND title IS NOT NULL
