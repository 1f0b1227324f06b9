WITH entries AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN TRY_CAST(date AS DATE) END AS mood_day
    FROM moods
)
SELECT mood_day, t.name AS moods_name,
       count(*) AS entry_count,
       count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY mood_day) AS day_share
FROM entries m
LEFT JOIN (SELECT DISTINCT * FROM mood_types) t ON t.id = m.mood_type_id
WHERE mood_day IS NOT NULL
GROUP BY mood_day, t.name
