WITH statuses(column_name, written, counted) AS (
    SELECT 'status', status, ['done', 'active', 'incoming'] FROM consultations
    UNION ALL
    SELECT 'payment_status', payment_status, ['settlement'] FROM consultations
)
SELECT column_name, written,
       lower(regexp_replace(written, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g')) AS intended,
       count(*) AS row_count
FROM statuses
WHERE list_contains(counted, intended) AND intended <> written
GROUP BY ALL
