SELECT id, title,
       regexp_replace(title, '[^a-zA-Z0-9\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS scrubbed_title
FROM publications
WHERE kind = 'music'
