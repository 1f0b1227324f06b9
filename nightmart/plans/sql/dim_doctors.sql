SELECT id AS doctor_id, username, email,
       regexp_replace(name, '[^a-zA-Z\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS name,
       regexp_replace(address, '[^a-zA-Z0-9.,\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS address,
       phone_number, gender, is_available, balance, experience,
       regexp_replace(practice_location, '[^a-zA-Z0-9\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g')
           AS practice_location,
       regexp_replace(practice_city, '[^a-zA-Z\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g')
           AS practice_city,
       fee,
       regexp_replace(specialist, '[^a-zA-Z\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g') AS specialist
FROM doctors
