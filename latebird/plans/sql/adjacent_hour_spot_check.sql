-- The congestion of ORD on 12 January 2004 at 6:00, as a feature and counted directly.
-- with: dated_flights, adjacent_hour_traffic
SELECT
    count(*) FILTER (dep_hour = 6) AS slice_flights,
    min(adjacent_hour_count) FILTER (dep_hour = 6) AS feature_value,
    count(*) FILTER (dep_hour IN (5, 7)) AS direct_count,
    count(*) FILTER (dep_hour IN (5, 7) AND flight_num IS NULL) AS unnumbered_count,
    feature_value = direct_count - unnumbered_count AS passed
FROM dated_flights
JOIN adjacent_hour_traffic USING (flight_id)
WHERE origin = 'ORD' AND flight_date = DATE '2004-01-12'
