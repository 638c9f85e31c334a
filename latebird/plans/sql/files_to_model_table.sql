-- The model table of the delivered flight and airport files.
-- with: flights = delivered_flights, airports = load_airport_file, model_table
SELECT * EXCLUDE (flight_id) FROM model_table
