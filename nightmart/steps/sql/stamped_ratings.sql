SELECT id, doctor_id, updated_at, TIMESTAMP '2024-01-16 06:00:00' AS uploaded_at
FROM ratings
