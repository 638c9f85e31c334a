-- Each categorical value's position among the sorted values seen before November 2004.
-- with: dated_model_rows
WITH seen AS (
    SELECT list_sort(list(DISTINCT COLUMNS(* EXCLUDE (flight_id))))
    FROM dated_model_rows
    WHERE flight_date < DATE '2004-11-01'
)
SELECT
    flight_id,
    r.flight_date < DATE '2004-11-01' AS is_train,
    list_position(seen.flight_month, r.flight_month) - 1 AS flight_month_code,
    list_position(seen.day_of_week, r.day_of_week) - 1 AS day_of_week_code,
    list_position(seen.dep_hour, r.dep_hour) - 1 AS dep_hour_code,
    list_position(seen.arr_hour, r.arr_hour) - 1 AS arr_hour_code,
    list_position(seen.unique_carrier, r.unique_carrier) - 1 AS unique_carrier_code,
    list_position(seen.is_holiday, r.is_holiday) - 1 AS is_holiday_code,
    list_position(seen.is_weekend, r.is_weekend) - 1 AS is_weekend_code,
    list_position(seen.is_extended_weekend, r.is_extended_weekend) - 1 AS is_extended_weekend_code,
    list_position(seen.week_of_month, r.week_of_month) - 1 AS week_of_month_code,
    list_position(seen.origin_state, r.origin_state) - 1 AS origin_state_code,
    list_position(seen.dest_state, r.dest_state) - 1 AS dest_state_code,
    list_position(seen.same_state, r.same_state) - 1 AS same_state_code
FROM dated_model_rows AS r, seen
