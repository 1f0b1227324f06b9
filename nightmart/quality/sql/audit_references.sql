WITH foreign_keys(child_table, child_column) AS (
    VALUES ('publications', 'doctor_id'),
           ('forums', 'doctor_id'),
           ('posts', 'user_id'),
           ('posts', 'forum_id'),
           ('moods', 'user_id'),
           ('moods', 'mood_type_id'),
           ('consultations', 'user_id'),
           ('consultations', 'doctor_id'),
           ('consultations', 'complaint_id'),
           ('payments', 'consultation_id'),
           ('ratings', 'user_id'),
           ('ratings', 'doctor_id'),
           ('engagements', 'user_id'),
           ('engagements', 'content_id')
),
uses(child_table, child_column, parent, id) AS (
    SELECT 'publications', 'doctor_id', 'doctors', doctor_id FROM publications
    UNION ALL SELECT 'forums', 'doctor_id', 'doctors', doctor_id FROM forums
    UNION ALL SELECT 'posts', 'user_id', 'users', user_id FROM posts
    UNION ALL SELECT 'posts', 'forum_id', 'forums', forum_id FROM posts
    UNION ALL SELECT 'moods', 'user_id', 'users', user_id FROM moods
    UNION ALL SELECT 'moods', 'mood_type_id', 'mood_types', mood_type_id FROM moods
    UNION ALL SELECT 'consultations', 'user_id', 'users', user_id FROM consultations
    UNION ALL SELECT 'consultations', 'doctor_id', 'doctors', doctor_id FROM consultations
    UNION ALL SELECT 'consultations', 'complaint_id', 'complaints', complaint_id FROM consultations
    UNION ALL SELECT 'payments', 'consultation_id', 'consultations', consultation_id FROM payments
    UNION ALL SELECT 'ratings', 'user_id', 'users', user_id FROM ratings
    UNION ALL SELECT 'ratings', 'doctor_id', 'doctors', doctor_id FROM ratings
    UNION ALL SELECT 'engagements', 'user_id', 'users', user_id FROM engagements
    UNION ALL SELECT 'engagements', 'content_id', kind, content_id FROM engagements
),
parents(parent, id, deleted_at) AS (
    SELECT 'doctors', id, deleted_at FROM doctors
    UNION SELECT 'users', id, deleted_at FROM users
    UNION SELECT 'forums', id, deleted_at FROM forums
    UNION SELECT 'mood_types', id, deleted_at FROM mood_types
    UNION SELECT 'complaints', id, deleted_at FROM complaints
    UNION SELECT 'consultations', id, deleted_at FROM consultations
    UNION SELECT kind, id, deleted_at FROM publications
    UNION SELECT 'post', id, deleted_at FROM posts
)
SELECT child_table, child_column,
       count(u.parent) AS row_count,
       count(u.parent) - count(u.id) AS null_rows,
       count(u.id) - count(p.id) AS orphan_rows,
       count(p.deleted_at) AS deleted_parent_rows
FROM foreign_keys
LEFT JOIN uses u USING (child_table, child_column)
LEFT JOIN parents p ON p.parent = u.parent AND p.id = u.id
GROUP BY child_table, child_column
