-- The flights that have an origin history and two airports with a state and a latitude.
-- with: origin_delay_history
WITH located AS (SELECT iata FROM airports WHERE state_code IS NOT NULL AND latitude IS NOT NULL)
SELECT flights.*
FROM flights
JOIN origin_delay_history USING (flight_id)
WHERE origin_trailing_delay IS NOT NULL AND origin IN (FROM located) AND dest IN (FROM located)
