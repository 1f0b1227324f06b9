WITH known AS (
    SELECT kind, id AS content_id FROM publications
    UNION
    SELECT 'post', id FROM posts
),
judged AS (
    SELECT e.*, CASE WHEN e.content_id IS NULL THEN 'null id'
                     WHEN k.content_id IS NULL THEN 'orphan'
                     WHEN e.updated_at IS NULL THEN 'undated'
                     ELSE 'counted' END AS fate
    FROM engagements e
    LEFT JOIN known k ON k.kind = e.kind AND k.content_id = e.content_id
)
SELECT kind, activity, CAST(updated_at AS DATE) AS event_day,
       count(*) AS row_count,
       count(*) FILTER (fate = 'null id') AS null_id_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'undated') AS undated_rows,
       count(*) FILTER (fate = 'counted') AS counted_rows,
       count(*) - count(DISTINCT (content_id, user_id, created_at, updated_at, deleted_at))
           AS repeated_rows
FROM judged
GROUP BY ALL
