SELECT *
FROM consultations
WHERE status IN ('done', 'active', 'incoming')
