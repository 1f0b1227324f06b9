WITH dated AS (
    SELECT *, CAST(updated_at AS DATE) AS report_day
    FROM ratings
    WHERE doctor_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT doctor_id, report_day,
       count(rate) OVER so_far AS rating_count,
       avg(rate) OVER so_far AS avg_rating,
       id AS latest_rating_id
FROM dated
WINDOW so_far AS (PARTITION BY doctor_id ORDER BY report_day)
QUALIFY row_number() OVER (PARTITION BY doctor_id, report_day ORDER BY updated_at DESC, id DESC) = 1
