SELECT id AS forum_id, doctor_id, name, description, created_at, updated_at
FROM forums
