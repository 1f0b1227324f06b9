SELECT id, user_id, doctor_id,
       avg(rate) OVER (PARTITION BY doctor_id) AS avg_rating,
       updated_at,
       TIMESTAMP '2024-01-16 06:00:00' AS uploaded_at
FROM ratings
WHERE doctor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY updated_at DESC NULLS FIRST, id DESC) = 1
