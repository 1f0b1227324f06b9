SELECT DISTINCT content_id, kind, activity, user_id, created_at, updated_at, deleted_at
FROM engagements
