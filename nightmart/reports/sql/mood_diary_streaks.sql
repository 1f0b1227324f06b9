WITH days AS (
    SELECT DISTINCT user_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN TRY_CAST(date AS DATE) END AS mood_day
    FROM moods
    WHERE user_id IS NOT NULL AND mood_day IS NOT NULL
),
starts AS (
    SELECT d.user_id, d.mood_day AS first_day
    FROM days d
    ANTI JOIN days eve ON eve.user_id = d.user_id AND eve.mood_day = d.mood_day - 1
),
running AS (
    SELECT d.user_id, d.mood_day, s.first_day, d.mood_day - s.first_day + 1 AS days_so_far
    FROM days d
    ASOF JOIN starts s ON s.user_id = d.user_id AND s.first_day <= d.mood_day
)
SELECT user_id,
       count(*) AS diary_days,
       count(DISTINCT first_day) AS streak_count,
       max(days_so_far) AS longest_streak,
       first(first_day ORDER BY days_so_far DESC, first_day) AS longest_start,
       coalesce(max(days_so_far) FILTER (mood_day = DATE '2024-01-15'), 0) AS current_streak
FROM running
GROUP BY user_id
