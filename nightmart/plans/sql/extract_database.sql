SELECT *
FROM (
    SELECT 'users', count(*), 12, count(deleted_at), min(updated_at), max(updated_at)
    FROM users
    UNION ALL
    SELECT 'doctors', count(*), 18, count(deleted_at), min(updated_at), max(updated_at)
    FROM doctors
    UNION ALL
    SELECT 'publications', count(*), 10, count(deleted_at), min(updated_at), max(updated_at)
    FROM publications
    UNION ALL
    SELECT 'forums', count(*), 7, count(deleted_at), min(updated_at), max(updated_at)
    FROM forums
    UNION ALL
    SELECT 'posts', count(*), 7, count(deleted_at), min(updated_at), max(updated_at)
    FROM posts
    UNION ALL
    SELECT 'mood_types', count(*), 5, count(deleted_at), min(updated_at), max(updated_at)
    FROM mood_types
    UNION ALL
    SELECT 'moods', count(*), 7, count(deleted_at), min(updated_at), max(updated_at)
    FROM moods
    UNION ALL
    SELECT 'complaints', count(*), 9, count(deleted_at), min(updated_at), max(updated_at)
    FROM complaints
    UNION ALL
    SELECT 'consultations', count(*), 11, count(deleted_at), min(updated_at), max(updated_at)
    FROM consultations
    UNION ALL
    SELECT 'payments', count(*), 10, count(deleted_at), min(updated_at), max(updated_at)
    FROM payments
    UNION ALL
    SELECT 'ratings', count(*), 8, count(deleted_at), min(updated_at), max(updated_at)
    FROM ratings
    UNION ALL
    SELECT 'engagements', count(*), 7, count(deleted_at), min(updated_at), max(updated_at)
    FROM engagements
) staged(table_name, row_count, column_count, deleted_rows, oldest_update, newest_update)
