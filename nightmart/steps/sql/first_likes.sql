SELECT kind, content_id, user_id, created_at, updated_at, deleted_at,
       count(*) OVER same_like AS row_count
FROM engagements
WHERE activity = 'like'
WINDOW same_like AS (PARTITION BY kind, content_id, user_id)
QUALIFY row_number() OVER (
    same_like ORDER BY created_at NULLS LAST, updated_at NULLS LAST, deleted_at NULLS LAST
) = 1
