WITH judged AS (
    SELECT p.id, p.status AS own_status, p.price,
           CASE WHEN c.id IS NULL THEN 'no_consultation'
                WHEN c.status IS NULL OR c.status NOT IN ('done', 'active', 'incoming')
                    THEN 'status_excluded'
                WHEN c.payment_status IS DISTINCT FROM 'settlement' THEN 'not_settled'
                WHEN c.user_id IS NULL THEN 'no_user'
                ELSE 'counted' END AS outcome,
           sum(p.price) AS over_all_pairs
    FROM payments p
    LEFT JOIN consultations c ON c.id = p.consultation_id
    GROUP BY ALL
)
SELECT outcome, own_status,
       count(*) AS payment_count,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS amount,
       CAST(coalesce(sum(over_all_pairs) FILTER (outcome = 'counted'), 0) AS DECIMAL(28, 2))
           AS fact_amount
FROM judged
GROUP BY outcome, own_status
