WITH moments AS (SELECT DISTINCT user_id, kind, content_id, activity, updated_at FROM engagements)
SELECT user_id, kind, content_id, v.updated_at AS viewed_at, l.updated_at AS liked_at
FROM moments v
JOIN moments l USING (user_id, kind, content_id)
WHERE v.activity = 'view'
  AND l.activity = 'like'
  AND l.updated_at BETWEEN v.updated_at AND v.updated_at + INTERVAL 30 MINUTE
