WITH counted AS (
    SELECT CAST(date_trunc('month', p.updated_at) AS DATE) AS month_start,
           d.specialist, d.practice_city, c.user_id, p.price
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN (SELECT DISTINCT * FROM consultations) c ON c.id = p.consultation_id
    LEFT JOIN (SELECT DISTINCT * FROM doctors) d ON d.id = c.doctor_id
    WHERE c.status IN ('done', 'active', 'incoming') AND c.payment_status = 'settlement'
)
SELECT CAST(3 - grouping(month_start) - grouping(specialist) - grouping(practice_city) AS INTEGER)
           AS depth,
       month_start, specialist, practice_city,
       count(*) AS payment_count,
       count(DISTINCT user_id) AS payer_count,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue
FROM counted
GROUP BY ROLLUP (month_start, specialist, practice_city)
HAVING count(*) > 0
