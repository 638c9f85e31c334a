-- Airports that have a state, with that state's size and their position as a unit vector.
SELECT
    *,
    count(*) OVER (PARTITION BY state_code) AS state_airports,
    cos(radians(latitude)) * cos(radians(longitude)) AS x,
    cos(radians(latitude)) * sin(radians(longitude)) AS y,
    sin(radians(latitude)) AS z
FROM airports
WHERE state_code IS NOT NULL
