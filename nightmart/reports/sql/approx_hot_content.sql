SELECT kind, content_id,
       count(*) AS estimated_count,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM engagements
WHERE content_id IS NOT NULL
GROUP BY kind, content_id
QUALIFY estimated_count * 1000 >= total_rows
