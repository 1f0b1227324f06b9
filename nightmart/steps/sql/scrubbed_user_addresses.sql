SELECT id, address,
       regexp_replace(address, '[^a-zA-Z0-9.,\x09-\x0D\x1C-\x20\x85\p{Z}]', '', 'g')
           AS scrubbed_address
FROM users
