SELECT *, CAST(updated_at AS DATE) AS event_day FROM engagements
