WITH methods AS (
    SELECT CAST(date_trunc('week', updated_at) AS DATE) AS week_start, payment_type, bank,
           count(*) AS attempt_count,
           count(*) FILTER (status = 'settlement') AS settled_count,
           CAST(coalesce(sum(price) FILTER (status = 'settlement'), 0) AS DECIMAL(28, 2))
               AS settled_amount
    FROM (SELECT DISTINCT * FROM payments)
    GROUP BY ALL
)
SELECT *,
       settled_count / attempt_count AS settlement_rate,
       attempt_count / sum(attempt_count) OVER (PARTITION BY week_start) AS attempt_share
FROM methods
