SELECT m.id AS user_mood_id, m.user_id, t.name AS moods_name,
       CAST(nullif(m.date, '') AS TIMESTAMP) AS date
FROM moods m
LEFT JOIN mood_types t ON t.id = m.mood_type_id
