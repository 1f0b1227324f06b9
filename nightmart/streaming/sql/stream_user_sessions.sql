WITH gaps AS (
    SELECT *, updated_at - lag(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS gap
    FROM engagements
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE)
               OVER (PARTITION BY user_id ORDER BY updated_at) AS session_no
    FROM gaps
)
SELECT user_id,
       min(updated_at) AS session_start,
       max(updated_at) AS session_end,
       count(*) FILTER (activity = 'like') AS total_like,
       count(*) FILTER (activity = 'view') AS view_count
FROM numbered
GROUP BY user_id, session_no
