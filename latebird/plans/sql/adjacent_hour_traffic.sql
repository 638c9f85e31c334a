-- Each flight's numbered neighbours in the hour before and the hour after.
-- with: dated_flights
SELECT f.flight_id, count(n.flight_num) AS adjacent_hour_count
FROM dated_flights AS f
LEFT JOIN dated_flights AS n
    ON n.origin = f.origin AND n.flight_date = f.flight_date AND abs(n.dep_hour - f.dep_hour) = 1
GROUP BY f.flight_id
