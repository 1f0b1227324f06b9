SELECT id, name,
       regexp_replace(name, '[^a-zA-Z\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS scrubbed_name
FROM users
