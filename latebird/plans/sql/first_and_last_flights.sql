-- The first five and last three dated flights in schedule order.
-- with: dated_flights
WITH ranked AS (
    SELECT
        row_number() OVER (ORDER BY flight_date, crs_dep_time NULLS LAST, flight_id) AS n,
        greatest(count(*) OVER () - 3, 0) AS before_last,
        flight_id, flight_date, crs_dep_time, unique_carrier, origin, dest
    FROM dated_flights
    WHERE flight_date IS NOT NULL
)
SELECT 'first' AS side, n::INT AS place, * EXCLUDE (n, before_last) FROM ranked WHERE n <= 5
UNION ALL
SELECT 'last', (n - before_last)::INT, * EXCLUDE (n, before_last) FROM ranked WHERE n > before_last
