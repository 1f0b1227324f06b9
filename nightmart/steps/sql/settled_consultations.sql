SELECT *
FROM consultations
WHERE payment_status = 'settlement'
