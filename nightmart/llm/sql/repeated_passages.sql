WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
),
windows AS (
    SELECT doc, doc_id, place, bytes[place : place + 49] AS ahead
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
),
judged AS (
    SELECT doc, place, ahead[1:1] AS byte,
           octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM windows
),
covered AS (
    SELECT doc, place, byte,
           bool_or(is_repeat IS TRUE) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING)
               AS is_removed
    FROM judged
),
runs AS (
    SELECT *, is_removed > lag(is_removed, 1, false) OVER (PARTITION BY doc ORDER BY place)
                  AS starts_span
    FROM covered
),
cuts AS (
    SELECT doc, count_if(is_removed) AS n_removed, count_if(starts_span) AS n_spans,
           unhex(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT is_removed)) AS kept
    FROM runs
    GROUP BY doc
)
SELECT doc_id,
       octet_length(bytes) AS n_bytes,
       coalesce(n_removed, 0)::BIGINT AS n_removed,
       coalesce(n_spans, 0)::BIGINT AS n_spans,
       sha256(coalesce(kept, ''::BLOB)) AS kept_sha256
FROM texts LEFT JOIN cuts USING (doc)
