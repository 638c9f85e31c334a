-- Carrier share and history of the located flights, taken over those flights alone.
-- with: flights = located_flights, dated_flights, carrier_share, carrier_delay_history
SELECT flight_id, carrier_share_pct, carrier_trailing_delay
FROM dated_flights
LEFT JOIN carrier_delay_history USING (unique_carrier, flight_date)
JOIN carrier_share USING (flight_id)
