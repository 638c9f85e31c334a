-- Each flight's 30-day and 90-day histories by destination, route, and carrier at the origin.
-- with: dated_flights
WITH keyed AS (
    SELECT 'dest' AS kind, dest AS a, '' AS b, * FROM dated_flights
    UNION ALL SELECT 'route', origin, dest, * FROM dated_flights
    UNION ALL SELECT 'carrier_origin', unique_carrier, origin, * FROM dated_flights
),
days AS (SELECT kind, a, b, flight_date, avg(arr_delay) AS delay FROM keyed GROUP BY ALL),
histories AS (
    SELECT
        d.kind, d.a, d.b, d.flight_date,
        avg(p.delay) FILTER (d.flight_date - p.flight_date <= 30)::DECIMAL(38, 8) AS last_30,
        avg(p.delay)::DECIMAL(38, 8) AS last_90
    FROM days AS d
    JOIN days AS p USING (kind, a, b)
    WHERE d.flight_date - p.flight_date BETWEEN 1 AND 90
    GROUP BY ALL
)
SELECT
    flight_id,
    round(max(last_30) FILTER (kind = 'dest'), 2)::DOUBLE AS dest_delay_30,
    round(max(last_90) FILTER (kind = 'dest'), 2)::DOUBLE AS dest_delay_90,
    round(max(last_30) FILTER (kind = 'route'), 2)::DOUBLE AS route_delay_30,
    round(max(last_90) FILTER (kind = 'route'), 2)::DOUBLE AS route_delay_90,
    round(max(last_30) FILTER (kind = 'carrier_origin'), 2)::DOUBLE AS carrier_origin_delay_30,
    round(max(last_90) FILTER (kind = 'carrier_origin'), 2)::DOUBLE AS carrier_origin_delay_90
FROM keyed
LEFT JOIN histories USING (kind, a, b, flight_date)
GROUP BY flight_id
