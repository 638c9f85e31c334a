-- The typed rows of the good flight lines.
-- with: delivered_flights
SELECT * EXCLUDE (flight_id) FROM delivered_flights
