WITH RECURSIVE views AS (
    SELECT user_id, updated_at, kind, content_id,
           dense_rank() OVER (ORDER BY kind, content_id) AS piece
    FROM engagements
    WHERE activity = 'view'
      AND user_id IS NOT NULL AND content_id IS NOT NULL AND updated_at IS NOT NULL
),
pieces AS (SELECT DISTINCT piece, kind, content_id FROM views),
steps AS (
    SELECT lag(piece) OVER path AS origin, piece, updated_at - lag(updated_at) OVER path AS gap
    FROM views
    WINDOW path AS (PARTITION BY user_id ORDER BY updated_at, piece)
),
links AS (
    SELECT origin, piece, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY origin) AS fraction
    FROM steps
    WHERE origin <> piece AND gap <= INTERVAL 30 MINUTE
    GROUP BY origin, piece
),
-- Every piece also passes nothing to itself, which keeps it listed and tells if it is a dead end.
flows(origin, piece, fraction, dead_end) AS (
    SELECT origin, piece, fraction, 0 FROM links
    UNION ALL
    SELECT piece, piece, 0, CAST(piece NOT IN (SELECT origin FROM links) AS INTEGER) FROM pieces
),
scores(iteration, piece, score) AS (
    SELECT 0, piece, 1 / count(*) OVER () FROM pieces
    UNION ALL
    SELECT s.iteration + 1, f.piece,
           (0.15 + 0.85 * sum(sum(s.score * f.dead_end)) OVER ()) / count(*) OVER ()
               + 0.85 * sum(s.score * f.fraction)
    FROM scores s
    JOIN flows f ON f.origin = s.piece
    WHERE s.iteration < 15
    GROUP BY s.iteration, f.piece
)
SELECT kind, content_id,
       (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM links l WHERE l.piece = p.piece)
           AS in_weight,
       score
FROM pieces p
JOIN scores s ON s.piece = p.piece AND s.iteration = 15
