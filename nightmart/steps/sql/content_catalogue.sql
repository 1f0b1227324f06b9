SELECT id, kind, doctor_id, NULL AS user_id, NULL AS forum_id, title, content, updated_at
FROM publications
UNION ALL
SELECT id, 'post', NULL, user_id, forum_id, NULL, content, updated_at
FROM posts
