WITH written AS (SELECT DISTINCT id, forum_id, user_id, created_at FROM posts),
likes AS (
    SELECT p.forum_id
    FROM engagements e
    JOIN written p ON p.id = e.content_id
    WHERE e.kind = 'post' AND e.activity = 'like'
)
SELECT f.id AS forum_id, f.doctor_id, f.name,
       (SELECT count(*) FROM written p WHERE p.forum_id = f.id) AS post_count,
       (SELECT count(DISTINCT user_id) FROM written p WHERE p.forum_id = f.id) AS author_count,
       (SELECT count(*) FROM likes l WHERE l.forum_id = f.id) AS total_like,
       (SELECT max(created_at) FROM written p WHERE p.forum_id = f.id) AS last_post_at,
       (SELECT user_id FROM written p WHERE p.forum_id = f.id AND user_id IS NOT NULL
        GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1) AS top_author_id
FROM (SELECT DISTINCT id, doctor_id, name FROM forums) f
