SELECT id AS rating_id, rate AS rating, message
FROM ratings
