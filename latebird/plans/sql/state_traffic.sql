-- Flights by origin and destination state, with the busiest airport.
WITH ends AS (
    SELECT 'origin' AS side, origin AS iata FROM flights UNION ALL SELECT 'dest', dest FROM flights
)
SELECT
    side, state_code,
    sum(n)::BIGINT AS flight_count,
    count(*) AS airports_used,
    first(iata ORDER BY n DESC, iata) AS top_airport,
    max(n) AS top_airport_flights
FROM (SELECT side, iata, count(*) AS n FROM ends GROUP BY ALL)
JOIN airports USING (iata)
WHERE state_code IS NOT NULL
GROUP BY ALL
