SELECT p.id AS payment_id, p.consultation_id, p.price, p.updated_at,
       c.user_id, c.doctor_id, c.status, c.payment_status, c.consultation_copies
FROM payments p
JOIN (SELECT *, count(*) AS consultation_copies FROM consultations GROUP BY ALL) c
  ON c.id = p.consultation_id
