SELECT id, date, CAST(nullif(date, '') AS TIMESTAMP) AS parsed_date
FROM moods
