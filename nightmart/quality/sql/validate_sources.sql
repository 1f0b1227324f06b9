WITH expected(table_name, row_count, column_name) AS (
    SELECT 'users', count(*), unnest([
        'id', 'username', 'email', 'name', 'address', 'phone_number', 'gender', 'age', 'points',
        'created_at', 'updated_at', 'deleted_at'
    ]) FROM users
    UNION ALL
    SELECT 'doctors', count(*), unnest([
        'id', 'username', 'email', 'name', 'address', 'phone_number', 'gender', 'is_available',
        'balance', 'experience', 'practice_location', 'practice_city', 'practice_province',
        'fee', 'specialist', 'created_at', 'updated_at', 'deleted_at'
    ]) FROM doctors
    UNION ALL
    SELECT 'publications', count(*), unnest([
        'id', 'kind', 'doctor_id', 'title', 'content', 'singer', 'date', 'created_at',
        'updated_at', 'deleted_at'
    ]) FROM publications
    UNION ALL
    SELECT 'forums', count(*), unnest([
        'id', 'doctor_id', 'name', 'description', 'created_at', 'updated_at', 'deleted_at'
    ]) FROM forums
    UNION ALL
    SELECT 'posts', count(*), unnest([
        'id', 'user_id', 'forum_id', 'content', 'created_at', 'updated_at', 'deleted_at'
    ]) FROM posts
    UNION ALL
    SELECT 'mood_types', count(*), unnest([
        'id', 'name', 'created_at', 'updated_at', 'deleted_at'
    ]) FROM mood_types
    UNION ALL
    SELECT 'moods', count(*), unnest([
        'id', 'user_id', 'mood_type_id', 'date', 'created_at', 'updated_at', 'deleted_at'
    ]) FROM moods
    UNION ALL
    SELECT 'complaints', count(*), unnest([
        'id', 'name', 'age', 'gender', 'message', 'medical_history', 'created_at', 'updated_at',
        'deleted_at'
    ]) FROM complaints
    UNION ALL
    SELECT 'consultations', count(*), unnest([
        'id', 'user_id', 'doctor_id', 'complaint_id', 'payment_status', 'is_accepted',
        'is_active', 'status', 'created_at', 'updated_at', 'deleted_at'
    ]) FROM consultations
    UNION ALL
    SELECT 'payments', count(*), unnest([
        'id', 'consultation_id', 'price', 'payment_type', 'bank', 'payment_link', 'status',
        'created_at', 'updated_at', 'deleted_at'
    ]) FROM payments
    UNION ALL
    SELECT 'ratings', count(*), unnest([
        'id', 'user_id', 'doctor_id', 'rate', 'message', 'created_at', 'updated_at',
        'deleted_at'
    ]) FROM ratings
    UNION ALL
    SELECT 'engagements', count(*), unnest([
        'content_id', 'kind', 'activity', 'user_id', 'created_at', 'updated_at', 'deleted_at'
    ]) FROM engagements
),
filled(table_name, column_name, cell) AS (
    SELECT 'users', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM users)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'doctors', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM doctors)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'publications', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM publications)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'forums', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM forums)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'posts', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM posts)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mood_types', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM mood_types)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'moods', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM moods)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'complaints', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM complaints)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'consultations', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM consultations)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM payments)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ratings', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ratings)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'engagements', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM engagements)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, row_count,
       row_count - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count
FROM expected
LEFT JOIN filled USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
