SELECT m.id, m.user_id, m.mood_type_id, t.name AS moods_name
FROM moods m
LEFT JOIN mood_types t ON t.id = m.mood_type_id
