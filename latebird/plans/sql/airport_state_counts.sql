-- Each airport that has a state, with the number of airports there.
SELECT iata, state_code, count(*) OVER (PARTITION BY state_code) AS state_airports
FROM airports
WHERE state_code IS NOT NULL
