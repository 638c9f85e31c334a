-- The carrier history of stored and delivered flights together, with each day's source.
-- with: flights = stored_and_delivered_flights, dated_flights, carrier_delay_history
SELECT h.*, if(min(source) = max(source), min(source), 'both') AS day_source
FROM carrier_delay_history AS h
JOIN dated_flights USING (unique_carrier, flight_date)
GROUP BY ALL
