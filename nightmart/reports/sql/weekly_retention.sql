WITH members AS (
    SELECT DISTINCT id AS user_id, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week
    FROM users
),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week,
       CAST((CAST(updated_at AS DATE) - cohort_week) // 7 AS INTEGER) AS week_no,
       cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_size AS retention
FROM engagements
JOIN members USING (user_id)
JOIN cohorts USING (cohort_week)
WHERE updated_at >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
