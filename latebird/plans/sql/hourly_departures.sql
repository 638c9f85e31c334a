-- Numbered departures per origin, day and hour, and in the two adjacent hours.
-- with: dated_flights
WITH hours AS (
    SELECT origin, flight_date, dep_hour, count(flight_num) AS departures
    FROM dated_flights
    WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND dep_hour IS NOT NULL
    GROUP BY ALL
)
SELECT h.*, coalesce(sum(n.departures), 0)::BIGINT AS adjacent_hour_count
FROM hours AS h
LEFT JOIN hours AS n
    ON n.origin = h.origin AND n.flight_date = h.flight_date AND abs(n.dep_hour - h.dep_hour) = 1
GROUP BY ALL
