-- The years, raw hours and countries that occur.
-- with: route_geography
SELECT DISTINCT attribute, coalesce(value, 'NA') AS value_text
FROM (
    SELECT 'flight_year' AS attribute, flight_year::VARCHAR AS value FROM flights
    UNION ALL SELECT 'raw_dep_hour', floor(crs_dep_time / 100)::INT::VARCHAR FROM flights
    UNION ALL SELECT 'raw_arr_hour', floor(crs_arr_time / 100)::INT::VARCHAR FROM flights
    UNION ALL SELECT 'origin_country', origin_country FROM route_geography
    UNION ALL SELECT 'dest_country', dest_country FROM route_geography
)
