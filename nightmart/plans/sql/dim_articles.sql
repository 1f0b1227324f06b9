SELECT id AS article_id, doctor_id, title, content, date
FROM publications
WHERE kind = 'article'
