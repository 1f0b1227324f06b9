WITH rules(table_name, column_name, kept) AS (
    VALUES ('users', 'name', 'a-zA-Z'),
           ('users', 'address', 'a-zA-Z0-9.,'),
           ('doctors', 'name', 'a-zA-Z'),
           ('doctors', 'address', 'a-zA-Z0-9.,'),
           ('doctors', 'practice_location', 'a-zA-Z0-9'),
           ('doctors', 'practice_city', 'a-zA-Z'),
           ('doctors', 'specialist', 'a-zA-Z'),
           ('publications', 'title', 'a-zA-Z0-9')
),
cells(table_name, column_name, raw) AS (
    SELECT 'users', 'name', name FROM users
    UNION ALL SELECT 'users', 'address', address FROM users
    UNION ALL SELECT 'doctors', 'name', name FROM doctors
    UNION ALL SELECT 'doctors', 'address', address FROM doctors
    UNION ALL SELECT 'doctors', 'practice_location', practice_location FROM doctors
    UNION ALL SELECT 'doctors', 'practice_city', practice_city FROM doctors
    UNION ALL SELECT 'doctors', 'specialist', specialist FROM doctors
    UNION ALL SELECT 'publications', 'title', title FROM publications WHERE kind = 'music'
),
compared AS (
    SELECT table_name, column_name, raw,
           regexp_replace(raw, '[^' || kept || '\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS scrubbed
    FROM rules
    LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name,
       count(raw) AS value_count,
       count(*) FILTER (scrubbed <> raw) AS changed_count,
       count(*) FILTER (scrubbed = '' AND raw <> '') AS emptied_count,
       CAST(coalesce(sum(length(raw) - length(scrubbed)), 0) AS BIGINT) AS removed_chars
FROM compared
GROUP BY table_name, column_name
