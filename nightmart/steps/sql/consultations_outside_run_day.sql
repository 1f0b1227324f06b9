SELECT id, user_id, doctor_id, status, updated_at
FROM consultations
WHERE CAST(updated_at AS DATE) IS DISTINCT FROM DATE '2024-01-16'
