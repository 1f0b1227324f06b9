SELECT id AS consultation_id, user_id, doctor_id, created_at AS start_date
FROM consultations
