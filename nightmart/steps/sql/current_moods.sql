SELECT id, user_id, mood_type_id, date, created_at, updated_at, deleted_at
FROM moods
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS FIRST, id DESC) = 1
