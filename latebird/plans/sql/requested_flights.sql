-- Each booking request once, in the shape of a flight.
SELECT DISTINCT
    request_id AS flight_id,
    year(flight_date) AS flight_year,
    month(flight_date)::INT AS flight_month,
    day(flight_date) AS day_of_month,
    isodow(flight_date)::INT AS day_of_week,
    crs_dep_time, crs_arr_time, unique_carrier, origin, dest,
    0 AS cancelled, 0 AS diverted,
    requested_at::DATE AS request_day
FROM booking_requests
