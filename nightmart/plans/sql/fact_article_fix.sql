SELECT p.id AS article_id,
       count(*) FILTER (e.activity = 'like') AS total_like,
       count(*) FILTER (e.activity = 'view') AS view_count,
       '2024-01-16' AS upload_at,
       '2024-01-15' AS updated_at
FROM (SELECT DISTINCT id FROM publications WHERE kind = 'article') p
LEFT JOIN (
    SELECT content_id, activity
    FROM engagements
    WHERE kind = 'article' AND CAST(updated_at AS DATE) = DATE '2024-01-15'
) e ON e.content_id = p.id
GROUP BY p.id
