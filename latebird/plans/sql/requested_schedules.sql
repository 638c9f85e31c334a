-- Each booking request with its calendar and route features.
-- with: flights = requested_flights, calendar_features, route_geography
FROM flights JOIN calendar_features USING (flight_id) JOIN route_geography USING (flight_id)
