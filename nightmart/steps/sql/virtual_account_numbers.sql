SELECT id, payment_link,
       CAST(CAST(nullif(number_text, '') AS DECIMAL(38, 10)) AS BIGINT) AS va_number
FROM (
    SELECT *, regexp_extract(
        payment_link,
        '^[\x09-\x0D ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x09-\x0D ]*$',
        1
    ) AS number_text
    FROM payments
)
