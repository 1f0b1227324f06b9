SELECT id AS complaint_id, name, age, gender, message, medical_history
FROM complaints
