SELECT id AS transaction_id, consultation_id, price, payment_type, bank,
       payment_link AS va_numbers, status AS transaction_status,
       created_at, updated_at AS transaction_time, deleted_at
FROM payments
