-- Each flight's aircraft attributes and age.
-- with: typed_planes
SELECT
    flight_id,
    tailnum IS NOT NULL AS is_registered,
    owner_type, aircraft_type, engine_type, reg_status, manufacture_year,
    CASE WHEN flight_year >= manufacture_year
        THEN flight_year - manufacture_year END AS aircraft_age
FROM flights
LEFT JOIN typed_planes ON tail_num = tailnum
