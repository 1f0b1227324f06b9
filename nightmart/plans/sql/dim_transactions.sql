SELECT id AS transaction_id, consultation_id, price, payment_type, bank,
       payment_link AS va_numbers, updated_at AS transaction_time, status AS transaction_status
FROM payments
