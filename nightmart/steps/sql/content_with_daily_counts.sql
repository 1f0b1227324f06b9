WITH known AS (
    SELECT kind, id AS content_id FROM publications
    UNION
    SELECT 'post', id FROM posts
),
yesterday AS (SELECT * FROM engagements WHERE CAST(updated_at AS DATE) = DATE '2024-01-15')
SELECT kind, content_id,
       count(*) FILTER (activity = 'like') AS total_like,
       count(*) FILTER (activity = 'view') AS view_count
FROM known
LEFT JOIN yesterday USING (kind, content_id)
GROUP BY kind, content_id
