-- Each flight file's lines by status, and the delays on its good lines.
-- with: checked_flight_lines, delivered_flights
SELECT
    file_name,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(*) FILTER (status = 'good') AS good_lines,
    count(*) FILTER (status = 'bad') AS bad_lines,
    count(arr_delay) AS known_delays,
    coalesce(sum(arr_delay), 0) AS total_delay
FROM checked_flight_lines
LEFT JOIN delivered_flights ON flight_id = line_id
GROUP BY file_name
