SELECT kind, id AS content_id FROM publications
UNION
SELECT 'post', id FROM posts
