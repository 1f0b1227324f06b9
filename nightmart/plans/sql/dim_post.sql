SELECT id AS post_id, user_id, forum_id, content, created_at, updated_at
FROM posts
