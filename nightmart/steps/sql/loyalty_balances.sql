SELECT id, points, coalesce(points, 0) AS balance
FROM users
