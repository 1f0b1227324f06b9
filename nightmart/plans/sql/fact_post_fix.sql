SELECT p.id AS post_id,
       count(*) FILTER (e.activity = 'like') AS total_like,
       '2024-01-16' AS upload_at,
       '2024-01-15' AS updated_at
FROM (SELECT DISTINCT id FROM posts) p
LEFT JOIN (
    SELECT content_id, activity
    FROM engagements
    WHERE kind = 'post' AND CAST(updated_at AS DATE) = DATE '2024-01-15'
) e ON e.content_id = p.id
GROUP BY p.id
