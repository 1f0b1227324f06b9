-- Odd steps fit the doctors' offsets and even steps the users', so step 19 is the tenth fit of
-- the doctors.
WITH RECURSIVE rated AS (
    SELECT *, avg(rate) OVER () AS overall_mean
    FROM (SELECT DISTINCT id, user_id, doctor_id, rate FROM ratings)
    WHERE user_id IS NOT NULL AND doctor_id IS NOT NULL AND rate BETWEEN 1 AND 5
),
sides(parity, party, other_party, surplus) AS (
    SELECT 0, user_id, doctor_id, rate - overall_mean FROM rated
    UNION ALL
    SELECT 1, doctor_id, user_id, rate - overall_mean FROM rated
),
fits(step, party, shift) AS (
    SELECT DISTINCT 0, user_id, CAST(0 AS DOUBLE) FROM rated
    UNION ALL
    SELECT f.step + 1, s.other_party, sum(s.surplus - f.shift) / (count(*) + 5)
    FROM fits f
    JOIN sides s ON s.parity = f.step % 2 AND s.party = f.party
    WHERE f.step < 19
    GROUP BY f.step, s.other_party
)
SELECT doctor_id,
       count(*) AS rating_count,
       avg(rate) AS avg_rating,
       min(overall_mean + shift) AS adjusted_rating
FROM rated
JOIN fits ON step = 19 AND party = doctor_id
GROUP BY doctor_id
