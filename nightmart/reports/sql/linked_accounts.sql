WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS channel,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM users
    WHERE contact <> ''
    UNION
    SELECT id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM users
    WHERE length(contact) >= 7
),
spokes AS (SELECT id, min(id) OVER (PARTITION BY channel, contact) AS other FROM contacts),
links AS (SELECT id, other FROM spokes UNION SELECT other, id FROM spokes),
reached(origin, id) AS (
    SELECT id, id FROM users WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT r.origin, l.other FROM reached r JOIN links l ON l.id = r.id WHERE l.other > r.origin
),
persons AS (SELECT id AS user_id, min(origin) AS person_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY person_id) AS account_count
FROM persons
