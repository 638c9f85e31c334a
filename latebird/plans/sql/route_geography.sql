-- Both ends of each flight and the distance between them.
-- with: placed_airports
SELECT
    flight_id,
    o.city AS origin_city, o.state_code AS origin_state, o.country AS origin_country,
    d.city AS dest_city, d.state_code AS dest_state, d.country AS dest_country,
    o.state_airports AS origin_state_airports,
    coalesce(o.state_code = d.state_code, false)::INT AS same_state,
    2 * 6371.01 * atan2(
        sqrt((o.x - d.x) ** 2 + (o.y - d.y) ** 2 + (o.z - d.z) ** 2),
        sqrt((o.x + d.x) ** 2 + (o.y + d.y) ** 2 + (o.z + d.z) ** 2)
    ) AS distance_km
FROM flights
LEFT JOIN placed_airports AS o ON origin = o.iata
LEFT JOIN placed_airports AS d ON dest = d.iata
