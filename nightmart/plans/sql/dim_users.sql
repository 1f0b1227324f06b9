SELECT id AS user_id, username, email,
       regexp_replace(name, '[^a-zA-Z\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS name,
       regexp_replace(address, '[^a-zA-Z0-9.,\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS address,
       phone_number, gender, age, points
FROM users
