SELECT doctor_id, avg(rate) AS avg_rating
FROM ratings
WHERE doctor_id IS NOT NULL
GROUP BY doctor_id
