WITH patients AS (
    SELECT d.specialist,
           CASE WHEN f.age BETWEEN 1 AND 120 THEN f.age // 10 * 10 END AS age_band,
           f.gender,
           count(*) AS consultation_count,
           count(DISTINCT f.id) AS complaint_count
    FROM (SELECT DISTINCT * FROM consultations) c
    JOIN (SELECT DISTINCT id, age, gender FROM complaints) f ON f.id = c.complaint_id
    LEFT JOIN (SELECT DISTINCT * FROM doctors) d ON d.id = c.doctor_id
    WHERE c.status IN ('done', 'active', 'incoming')
    GROUP BY ALL
)
SELECT *,
       consultation_count / sum(consultation_count) OVER (PARTITION BY specialist)
           AS specialist_share
FROM patients
