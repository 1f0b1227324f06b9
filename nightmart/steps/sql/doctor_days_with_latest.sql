SELECT CAST(updated_at AS DATE) AS report_day,
       count(*) OVER same_day AS total_consultation,
       id, doctor_id, user_id, updated_at
FROM consultations
WHERE status IN ('done', 'active', 'incoming') AND doctor_id IS NOT NULL AND updated_at IS NOT NULL
WINDOW same_day AS (PARTITION BY doctor_id, CAST(updated_at AS DATE))
QUALIFY row_number() OVER (same_day ORDER BY updated_at DESC, id DESC) = 1
