WITH known AS (
    SELECT kind, id AS content_id FROM publications
    UNION
    SELECT 'post', id FROM posts
),
dated AS (SELECT *, CAST(updated_at AS DATE) AS event_day FROM engagements),
counts AS (
    SELECT kind, content_id,
           count(*) FILTER (activity = 'like') AS total_like,
           count(*) FILTER (activity = 'view') AS view_count,
           count(*) FILTER (event_day BETWEEN DATE '2024-01-09' AND DATE '2024-01-15') AS last_week,
           count(*) FILTER (event_day BETWEEN DATE '2024-01-02' AND DATE '2024-01-08') AS prior_week
    FROM known
    LEFT JOIN dated USING (kind, content_id)
    GROUP BY kind, content_id
)
SELECT *,
       total_like / nullif(view_count, 0) AS like_rate,
       last_week / nullif(prior_week, 0) AS growth
FROM counts
