-- Brute force, for small tables only.
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY "user") AS size FROM user_pages QUALIFY size >= 5
)
SELECT a."user" AS user_a, b."user" AS user_b, count(*) AS shared_pages,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a
JOIN sets b ON a.page = b.page AND a."user" < b."user"
GROUP BY a."user", b."user", a.size, b.size
HAVING similarity >= 0.5
