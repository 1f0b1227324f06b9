WITH entries AS (
    SELECT DISTINCT m.id, m.user_id, t.name,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN TRY_CAST(date AS DATE) END AS mood_day
    FROM moods m
    LEFT JOIN mood_types t ON t.id = m.mood_type_id
),
visits AS (SELECT DISTINCT * FROM consultations WHERE status = 'done'),
earlier AS (
    SELECT c.id AS consultation_id, m.id, m.name
    FROM visits c
    JOIN entries m ON m.user_id = c.user_id
    WHERE CAST(c.created_at AS DATE) - m.mood_day BETWEEN 1 AND 7
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY m.mood_day DESC, m.id DESC) = 1
),
later AS (
    SELECT c.id AS consultation_id, m.id, m.name
    FROM visits c
    JOIN entries m ON m.user_id = c.user_id
    WHERE m.mood_day - CAST(c.updated_at AS DATE) BETWEEN 1 AND 7
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY m.mood_day, m.id DESC) = 1
)
SELECT c.id AS consultation_id, c.user_id, c.doctor_id,
       earlier.id AS before_id, earlier.name AS mood_before,
       later.id AS after_id, later.name AS mood_after
FROM visits c
LEFT JOIN earlier ON earlier.consultation_id = c.id
LEFT JOIN later ON later.consultation_id = c.id
