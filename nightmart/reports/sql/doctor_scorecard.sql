WITH valid AS (SELECT DISTINCT * FROM consultations WHERE status IN ('done', 'active', 'incoming')),
paid AS (
    SELECT c.doctor_id, p.price
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN valid c ON c.id = p.consultation_id
    WHERE c.payment_status = 'settlement'
),
rated AS (SELECT DISTINCT * FROM ratings),
lines AS (
    SELECT d.id AS doctor_id, d.specialist,
           (SELECT count(*) FROM valid c WHERE c.doctor_id = d.id) AS consultation_count,
           (SELECT count(DISTINCT user_id) FROM valid c WHERE c.doctor_id = d.id) AS patient_count,
           (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2))
            FROM paid p WHERE p.doctor_id = d.id) AS revenue,
           (SELECT count(rate) FROM rated r WHERE r.doctor_id = d.id) AS rating_count,
           (SELECT avg(rate) FROM rated r WHERE r.doctor_id = d.id) AS avg_rating
    FROM (SELECT DISTINCT id, specialist FROM doctors) d
)
SELECT *, rank() OVER (PARTITION BY specialist ORDER BY revenue DESC) AS revenue_rank
FROM lines
