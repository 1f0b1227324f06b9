WITH known AS (
    SELECT kind, id AS content_id FROM publications
    UNION
    SELECT 'post', id FROM posts
)
SELECT kind, content_id, CAST(updated_at AS DATE) AS report_day,
       count(*) FILTER (activity = 'like') AS total_like,
       count(*) FILTER (activity = 'view') AS view_count
FROM engagements
JOIN known USING (kind, content_id)
WHERE updated_at IS NOT NULL
GROUP BY ALL
