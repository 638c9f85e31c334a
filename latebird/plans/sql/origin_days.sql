-- Flights and mean delay per origin and day.
-- with: dated_flights
SELECT origin, flight_date, count(*) AS flight_count, avg(arr_delay) AS daily_mean_delay
FROM dated_flights
WHERE origin IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
