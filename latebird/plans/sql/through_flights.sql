-- Each flight's previous leg, its place in the chain and whether it connects at all.
-- with: dated_flights
WITH RECURSIVE feeds AS (
    SELECT a.flight_id AS feeder, a.crs_dep_time AS feeder_time, b.flight_id AS fed
    FROM dated_flights AS a
    JOIN dated_flights AS b USING (flight_date, unique_carrier, flight_num)
    WHERE a.dest = b.origin AND a.crs_dep_time < b.crs_dep_time
),
latest AS (
    SELECT fed, first(feeder ORDER BY feeder_time DESC, feeder) AS feeder FROM feeds GROUP BY fed
),
legs AS (
    SELECT flight_id, NULL::BIGINT AS previous_flight_id, 1 AS leg_number
    FROM flights
    WHERE flight_id NOT IN (SELECT fed FROM latest)
    UNION ALL
    SELECT fed, feeder, leg_number + 1 FROM latest JOIN legs ON flight_id = feeder
)
SELECT
    *,
    (flight_id IN (SELECT feeder FROM feeds UNION SELECT fed FROM feeds))::INT AS is_connecting
FROM legs
