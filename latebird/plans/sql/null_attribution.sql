-- The nulls of each flight column among disrupted and other flights.
WITH gaps AS (
    SELECT
        coalesce(cancelled = 1 OR diverted = 1, false) AS is_disrupted,
        COLUMNS(* EXCLUDE (flight_id)) IS NULL
    FROM flights
)
SELECT
    column_name,
    count(*) FILTER (is_null) AS null_count,
    count(*) FILTER (is_null AND is_disrupted) AS disrupted_null_count,
    count(*) FILTER (is_null AND NOT is_disrupted) AS other_null_count,
    count(*) FILTER (is_disrupted) AS disrupted_flights,
    null_count > 0 AND other_null_count = 0 AS fully_explained
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (is_disrupted)) INTO NAME column_name VALUE is_null)
GROUP BY column_name
