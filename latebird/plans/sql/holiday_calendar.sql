-- Holidays with the number of flights on each.
-- with: dated_flights, holiday_dates
SELECT *, (SELECT count(*) FROM dated_flights WHERE flight_date = holiday_date) AS flight_count
FROM holiday_dates
