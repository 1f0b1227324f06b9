WITH per_party AS (
    SELECT 'doctor' AS party, doctor_id AS party_id, * FROM consultations
    UNION ALL
    SELECT 'user', user_id, * FROM consultations
)
SELECT party, party_id, CAST(updated_at AS DATE) AS report_day,
       count(*) OVER same_day AS total_consultation,
       id, doctor_id, user_id, updated_at
FROM per_party
WHERE status IN ('done', 'active', 'incoming') AND party_id IS NOT NULL AND updated_at IS NOT NULL
WINDOW same_day AS (PARTITION BY party, party_id, CAST(updated_at AS DATE))
QUALIFY row_number() OVER (same_day ORDER BY updated_at DESC, id DESC) = 1
