WITH known AS (
    SELECT kind, id AS content_id FROM publications
    UNION
    SELECT 'post', id FROM posts
),
timed AS (
    SELECT kind, content_id, activity, CAST(updated_at AS DATE) AS report_day,
           coalesce(created_at >= report_day + INTERVAL 30 HOUR, false) AS is_late
    FROM engagements
    JOIN known USING (kind, content_id)
    WHERE updated_at IS NOT NULL
)
SELECT kind, content_id, report_day,
       count(*) FILTER (activity = 'like' AND NOT is_late) AS reported_likes,
       count(*) FILTER (activity = 'view' AND NOT is_late) AS reported_views,
       count(*) FILTER (activity = 'like' AND is_late) AS late_likes,
       count(*) FILTER (activity = 'view' AND is_late) AS late_views
FROM timed
GROUP BY kind, content_id, report_day
HAVING bool_or(is_late)
