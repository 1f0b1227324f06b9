SELECT id, user_id, mood_type_id, date
FROM moods
