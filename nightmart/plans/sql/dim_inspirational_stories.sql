SELECT id AS story_id, doctor_id, title, content, date
FROM publications
WHERE kind = 'story'
