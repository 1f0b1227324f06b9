WITH keyed(table_name) AS (
    VALUES ('users'), ('doctors'), ('publications'), ('forums'), ('posts'), ('mood_types'),
           ('moods'), ('complaints'), ('consultations'), ('payments'), ('ratings')
),
records(table_name, copies, versions) AS (
    SELECT 'users', count(*), count(DISTINCT r) FROM users r GROUP BY id
    UNION ALL
    SELECT 'doctors', count(*), count(DISTINCT r) FROM doctors r GROUP BY id
    UNION ALL
    SELECT 'publications', count(*), count(DISTINCT r) FROM publications r GROUP BY kind, id
    UNION ALL
    SELECT 'forums', count(*), count(DISTINCT r) FROM forums r GROUP BY id
    UNION ALL
    SELECT 'posts', count(*), count(DISTINCT r) FROM posts r GROUP BY id
    UNION ALL
    SELECT 'mood_types', count(*), count(DISTINCT r) FROM mood_types r GROUP BY id
    UNION ALL
    SELECT 'moods', count(*), count(DISTINCT r) FROM moods r GROUP BY id
    UNION ALL
    SELECT 'complaints', count(*), count(DISTINCT r) FROM complaints r GROUP BY id
    UNION ALL
    SELECT 'consultations', count(*), count(DISTINCT r) FROM consultations r GROUP BY id
    UNION ALL
    SELECT 'payments', count(*), count(DISTINCT r) FROM payments r GROUP BY id
    UNION ALL
    SELECT 'ratings', count(*), count(DISTINCT r) FROM ratings r GROUP BY id
)
SELECT table_name,
       CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
       count(copies) AS record_count,
       count(*) FILTER (copies > 1) AS repeated_records,
       coalesce(max(copies), 0) AS most_copies,
       count(*) FILTER (versions > 1) AS conflicting_records
FROM keyed
LEFT JOIN records USING (table_name)
GROUP BY table_name
