SELECT user_id, CAST(updated_at AS DATE) AS update_day,
       id, mood_type_id, date, created_at, updated_at, deleted_at
FROM moods
WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, update_day ORDER BY updated_at DESC, id DESC) = 1
