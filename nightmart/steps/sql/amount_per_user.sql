SELECT c.user_id, CAST(coalesce(sum(p.price), 0) AS DECIMAL(28, 2)) AS total_amount
FROM payments p
JOIN consultations c ON c.id = p.consultation_id
WHERE c.status IN ('done', 'active', 'incoming')
  AND c.payment_status = 'settlement'
  AND c.user_id IS NOT NULL
GROUP BY c.user_id
