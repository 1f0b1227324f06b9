SELECT id AS music_id, doctor_id,
       regexp_replace(title, '[^a-zA-Z0-9\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS title,
       singer
FROM publications
WHERE kind = 'music'
