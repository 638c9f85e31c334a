-- The cancelled or diverted flights.
-- with: dated_flights
SELECT
    flight_id, flight_date, unique_carrier, flight_num, origin, dest, cancelled, cancellation_code,
    diverted, arr_delay
FROM dated_flights
WHERE is_disrupted
