-- Flights and mean delay per carrier and day.
-- with: dated_flights
SELECT unique_carrier, flight_date, count(*) AS flight_count, avg(arr_delay) AS daily_mean_delay
FROM dated_flights
WHERE unique_carrier IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
