SELECT kind, content_id,
       count(*) FILTER (activity = 'like') AS total_like,
       count(*) FILTER (activity = 'view') AS view_count
FROM engagements
WHERE content_id IS NOT NULL
GROUP BY kind, content_id
