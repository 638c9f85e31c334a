-- The number of distinct values in each flight column and in the two hours.
-- with: dated_flights
UNPIVOT (
    SELECT count(DISTINCT COLUMNS(* EXCLUDE (flight_id, flight_date, is_disrupted)))
    FROM dated_flights
)
ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
