WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc, list_distinct(list_transform(
               generate_series(1, greatest(len(words) - 3, 1)),
               lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3])
           )) AS shingles
    FROM texts
    WHERE len(words) > 0
),
holdings AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT one.doc, other.doc AS partner
    FROM holdings AS one JOIN holdings AS other USING (shingle)
    GROUP BY one.doc, other.doc, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
paths AS (
    SELECT doc, doc_id AS reached FROM texts
    UNION
    SELECT partner, reached FROM paths JOIN links USING (doc)
)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, component_id
FROM texts
LEFT JOIN sets USING (doc)
JOIN (SELECT doc, min(reached) AS component_id FROM paths GROUP BY doc) USING (doc)
