SELECT id, updated_at, DATE '2024-01-16' AS run_day, DATE '2024-01-15' AS report_day,
       CAST(updated_at AS DATE) = DATE '2024-01-15' AS is_reported
FROM consultations
