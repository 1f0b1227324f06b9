WITH watched(table_name) AS (
    VALUES ('engagements'), ('consultations'), ('payments'), ('ratings'), ('moods'), ('posts')
),
days AS (SELECT DATE '2024-01-15' - CAST(n AS INTEGER) AS day FROM range(28) offsets(n)),
changes(table_name, updated_at) AS (
    SELECT 'engagements', updated_at FROM engagements
    UNION ALL SELECT 'consultations', updated_at FROM consultations
    UNION ALL SELECT 'payments', updated_at FROM payments
    UNION ALL SELECT 'ratings', updated_at FROM ratings
    UNION ALL SELECT 'moods', updated_at FROM moods
    UNION ALL SELECT 'posts', updated_at FROM posts
),
daily AS (
    SELECT table_name, CAST(updated_at AS DATE) AS day, count(*) AS n FROM changes GROUP BY ALL
)
SELECT w.table_name, w.day,
       CAST(coalesce(sum(n) FILTER (d.day = w.day), 0) AS BIGINT) AS row_count,
       coalesce(sum(n) FILTER (w.day - d.day BETWEEN 1 AND 7), 0) / 7 AS usual_count,
       row_count NOT BETWEEN usual_count / 2 AND usual_count * 2 AS is_unusual
FROM (SELECT * FROM watched, days) w
LEFT JOIN daily d ON d.table_name = w.table_name
GROUP BY w.table_name, w.day
