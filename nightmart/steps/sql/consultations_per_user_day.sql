SELECT user_id, CAST(updated_at AS DATE) AS report_day, count(*) AS total_consultation
FROM consultations
WHERE status IN ('done', 'active', 'incoming') AND user_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
