SELECT row_number() OVER (ORDER BY updated_at NULLS LAST, id) AS row_no,
       id, consultation_id, price, updated_at
FROM payments
