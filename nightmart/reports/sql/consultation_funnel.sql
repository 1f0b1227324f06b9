WITH stages AS (
    SELECT CAST(date_trunc('week', c.created_at) AS DATE) AS week_start, d.specialist,
           count(*) AS requested,
           count(*) FILTER (is_accepted) AS accepted,
           count(*) FILTER (is_accepted AND payment_status = 'settlement') AS paid,
           count(*) FILTER (is_accepted AND payment_status = 'settlement' AND status = 'done')
               AS completed
    FROM (SELECT DISTINCT * FROM consultations) c
    LEFT JOIN (SELECT DISTINCT * FROM doctors) d ON d.id = c.doctor_id
    GROUP BY ALL
)
SELECT *, completed / requested AS completion_rate
FROM stages
