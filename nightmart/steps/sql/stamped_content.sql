SELECT kind, content_id, '2024-01-16' AS upload_at, '2024-01-15' AS updated_at
FROM (SELECT kind, id AS content_id FROM publications UNION ALL SELECT 'post', id FROM posts)
