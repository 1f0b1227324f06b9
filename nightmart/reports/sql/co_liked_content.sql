WITH likers AS (
    SELECT DISTINCT e.kind, e.content_id, e.user_id
    FROM engagements e
    SEMI JOIN publications p ON p.kind = e.kind AND p.id = e.content_id
    WHERE e.activity = 'like' AND e.user_id IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY kind, content_id) AS liker_count FROM likers),
pairs AS (
    SELECT a.kind, a.content_id, b.content_id AS other_id,
           count(*) AS shared_users,
           count(*) / (a.liker_count + b.liker_count - count(*)) AS similarity
    FROM sized a
    JOIN sized b ON b.kind = a.kind AND b.user_id = a.user_id AND b.content_id <> a.content_id
    GROUP BY a.kind, a.content_id, a.liker_count, b.content_id, b.liker_count
    HAVING count(*) >= 2
)
SELECT kind, content_id,
       CAST(row_number() OVER (
           PARTITION BY kind, content_id ORDER BY similarity DESC, other_id
       ) AS INTEGER) AS place,
       other_id, shared_users, similarity
FROM pairs
QUALIFY place <= 5
