SELECT p.doctor_id, p.kind,
       count(DISTINCT p.id) AS piece_count,
       count(*) FILTER (activity IS NULL) AS idle_count,
       count(*) FILTER (activity = 'like') AS total_like,
       count(*) FILTER (activity = 'view') AS view_count,
       count(DISTINCT e.user_id) AS audience
FROM (SELECT DISTINCT id, kind, doctor_id FROM publications) p
LEFT JOIN engagements e ON e.kind = p.kind AND e.content_id = p.id
WHERE p.doctor_id IS NOT NULL
GROUP BY p.doctor_id, p.kind
