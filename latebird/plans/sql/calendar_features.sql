-- Each flight's date, hours and calendar flags.
-- with: dated_flights, holiday_dates
SELECT
    flight_id, flight_date, dep_hour, arr_hour,
    (holiday_date IS NOT NULL)::INT AS is_holiday,
    coalesce(day_of_week IN (6, 7), false)::INT AS is_weekend,
    coalesce(day_of_week IN (1, 5), false)::INT AS is_extended_weekend,
    ceil(day_of_month / 7)::INT AS week_of_month
FROM dated_flights
LEFT JOIN holiday_dates ON flight_date = holiday_date
