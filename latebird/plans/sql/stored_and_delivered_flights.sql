-- The flights table together with the good flight lines.
-- with: delivered_flights
SELECT *, 'stored' AS source FROM flights
UNION ALL
SELECT *, 'delivered' FROM delivered_flights
