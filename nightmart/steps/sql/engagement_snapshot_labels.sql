SELECT kind, content_id, activity,
       strftime(e.updated_at + INTERVAL 1 DAY, '%Y-%m-%d') AS upload_at,
       strftime(e.updated_at, '%Y-%m-%d') AS updated_at
FROM engagements e
