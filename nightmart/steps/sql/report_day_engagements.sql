SELECT *
FROM engagements
WHERE CAST(updated_at AS DATE) = DATE '2024-01-15'
