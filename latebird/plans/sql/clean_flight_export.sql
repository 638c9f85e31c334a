-- Complete flights with their schedule, route and labels.
-- with: dated_flights
SELECT *
FROM (
    SELECT
        flight_month, day_of_month, day_of_week, dep_hour, arr_hour, unique_carrier, flight_num,
        origin, dest, (arr_delay > 15)::INT AS is_delayed, arr_delay AS delay_minutes
    FROM dated_flights
)
WHERE COLUMNS(*) IS NOT NULL
