SELECT id, doctor_id, user_id,
       count(*) OVER (PARTITION BY doctor_id) AS total_consultation,
       updated_at,
       TIMESTAMP '2024-01-16 06:00:00' AS uploaded_at
FROM consultations
WHERE status IN ('done', 'active', 'incoming')
  AND CAST(updated_at AS DATE) = DATE '2024-01-15'
  AND doctor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY updated_at DESC, id DESC) = 1
