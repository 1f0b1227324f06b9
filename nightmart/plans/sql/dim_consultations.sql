SELECT id AS consultation_id, complaint_id, payment_status, is_accepted, is_active,
       status AS consultation_status, created_at AS start_date, updated_at AS finish_date
FROM consultations
