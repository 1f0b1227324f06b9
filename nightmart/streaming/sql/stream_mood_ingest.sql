WITH entries AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN TRY_CAST(date AS DATE) END AS mood_day
    FROM moods
)
SELECT m.id AS user_mood_id, m.user_id, t.name AS moods_name, m.mood_day,
       CASE WHEN m.mood_day IS NULL THEN 'bad_date'
            WHEN m.user_id IS NULL THEN 'no_user'
            WHEN t.id IS NULL THEN 'unknown_type'
            ELSE 'loaded' END AS outcome
FROM entries m
LEFT JOIN (SELECT DISTINCT * FROM mood_types) t ON t.id = m.mood_type_id
