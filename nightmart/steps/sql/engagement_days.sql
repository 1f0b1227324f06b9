SELECT kind, content_id, activity, updated_at, CAST(updated_at AS DATE) AS event_day
FROM engagements
