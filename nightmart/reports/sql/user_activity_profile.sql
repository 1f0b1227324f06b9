WITH valid AS (SELECT DISTINCT * FROM consultations WHERE status IN ('done', 'active', 'incoming')),
paid AS (
    SELECT c.user_id, p.price
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN valid c ON c.id = p.consultation_id
    WHERE c.payment_status = 'settlement'
),
moments AS (
    SELECT user_id, updated_at FROM engagements
    UNION ALL SELECT user_id, updated_at FROM posts
    UNION ALL SELECT user_id, updated_at FROM moods
    UNION ALL SELECT user_id, updated_at FROM valid
)
SELECT u.id AS user_id,
       (SELECT count(*) FROM engagements e WHERE e.user_id = u.id AND activity = 'like')
           AS total_like,
       (SELECT count(*) FROM engagements e WHERE e.user_id = u.id AND activity = 'view')
           AS view_count,
       (SELECT count(DISTINCT p.id) FROM posts p WHERE p.user_id = u.id) AS post_count,
       (SELECT count(DISTINCT m.id) FROM moods m WHERE m.user_id = u.id) AS mood_count,
       (SELECT count(*) FROM valid c WHERE c.user_id = u.id) AS consultation_count,
       (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) FROM paid p WHERE p.user_id = u.id)
           AS total_amount,
       (SELECT max(updated_at) FROM moments m WHERE m.user_id = u.id) AS last_active_at
FROM (SELECT DISTINCT id FROM users) u
