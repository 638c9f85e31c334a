-- The 18 features and two labels of the located flights, nulls included.
-- with: calendar_features, adjacent_hour_traffic, origin_delay_history, route_geography
-- with: located_carrier_features
SELECT
    flight_id, flight_date,
    flight_month, day_of_week, dep_hour, arr_hour, unique_carrier, is_holiday, is_weekend,
    is_extended_weekend, week_of_month, origin_state, dest_state, same_state,
    adjacent_hour_count, origin_trailing_delay, origin_state_airports, distance_km,
    carrier_share_pct, carrier_trailing_delay,
    (arr_delay > 15)::INT AS is_delayed,
    arr_delay AS delay_minutes
FROM flights
JOIN calendar_features USING (flight_id)
JOIN adjacent_hour_traffic USING (flight_id)
JOIN origin_delay_history USING (flight_id)
JOIN route_geography USING (flight_id)
JOIN located_carrier_features USING (flight_id)
