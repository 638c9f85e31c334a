-- The flights that break each rule.
-- with: dated_flights
WITH verdicts AS (
    SELECT
        flight_id,
        flight_date IS NULL AS no_date,
        coalesce(isodow(flight_date) <> day_of_week, false) AS wrong_weekday,
        coalesce(crs_dep_time NOT BETWEEN 0 AND 2400 OR crs_dep_time % 100 > 59, true)
            AS bad_dep_time,
        coalesce(crs_arr_time NOT BETWEEN 0 AND 2400 OR crs_arr_time % 100 > 59, true)
            AS bad_arr_time,
        arr_delay IS NULL AND NOT is_disrupted AS unexplained_missing_delay
    FROM dated_flights
)
SELECT
    rule_name,
    count(*) FILTER (broken) AS flight_count,
    min(flight_id) FILTER (broken) AS first_flight_id,
    NOT bool_or(broken) AS passed
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (flight_id)) INTO NAME rule_name VALUE broken)
GROUP BY rule_name
