-- Every flight with its date, scheduled hours and whether it was disrupted.
SELECT
    *,
    CASE WHEN flight_year BETWEEN 1 AND 9999
        THEN try(make_date(flight_year, flight_month, day_of_month)) END AS flight_date,
    CASE floor(crs_dep_time / 100) WHEN 24 THEN 0 ELSE floor(crs_dep_time / 100) END::INT
        AS dep_hour,
    CASE floor(crs_arr_time / 100) WHEN 24 THEN 0 ELSE floor(crs_arr_time / 100) END::INT
        AS arr_hour,
    coalesce(cancelled = 1 OR diverted = 1, false) AS is_disrupted
FROM flights
