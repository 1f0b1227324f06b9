WITH known AS (
    SELECT kind, id AS content_id FROM publications
    UNION
    SELECT 'post', id FROM posts
),
days AS (SELECT DATE '2024-01-01' + CAST(n AS INTEGER) AS report_day FROM range(15) offsets(n)),
dated AS (SELECT *, CAST(updated_at AS DATE) AS report_day FROM engagements)
SELECT kind, content_id, report_day,
       count(*) FILTER (activity = 'like') AS total_like,
       CASE WHEN kind <> 'post' THEN count(*) FILTER (activity = 'view') END AS view_count
FROM (SELECT * FROM known, days)
LEFT JOIN dated USING (kind, content_id, report_day)
GROUP BY kind, content_id, report_day
