WITH known AS (
    SELECT kind, id AS content_id FROM publications
    UNION
    SELECT 'post', id FROM posts
),
daily AS (
    SELECT kind, content_id, CAST(updated_at AS DATE) AS report_day,
           count(*) FILTER (activity = 'like') AS total_like,
           count(*) FILTER (activity = 'view') AS view_count
    FROM engagements
    JOIN known USING (kind, content_id)
    WHERE updated_at IS NOT NULL
    GROUP BY ALL
),
titles AS (SELECT DISTINCT kind, id AS content_id, title FROM publications)
SELECT kind, report_day,
       CAST(row_number() OVER (
           PARTITION BY kind, report_day ORDER BY total_like DESC, view_count DESC, content_id
       ) AS INTEGER) AS place,
       content_id, title, total_like, view_count
FROM daily
LEFT JOIN titles USING (kind, content_id)
QUALIFY place <= 10
