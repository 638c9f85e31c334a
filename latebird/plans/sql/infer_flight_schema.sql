-- The classes of the values in each flight field, and the type that they imply.
-- with: checked_flight_lines
WITH header AS (
    SELECT unnest(range(1, 30))::INT AS field_position, unnest([
        'Year', 'Month', 'DayofMonth', 'DayOfWeek', 'DepTime', 'CRSDepTime', 'ArrTime',
        'CRSArrTime', 'UniqueCarrier', 'FlightNum', 'TailNum', 'ActualElapsedTime',
        'CRSElapsedTime', 'AirTime', 'ArrDelay', 'DepDelay', 'Origin', 'Dest', 'Distance', 'TaxiIn',
        'TaxiOut', 'Cancelled', 'CancellationCode', 'Diverted', 'CarrierDelay', 'WeatherDelay',
        'NASDelay', 'SecurityDelay', 'LateAircraftDelay'
    ]) AS field_name
),
cells AS (
    SELECT line_id, unnest(range(1, 30)) AS place, unnest(f) AS x
    FROM checked_flight_lines
    WHERE len(f) = 29 AND status <> 'skipped'
)
SELECT
    field_position, field_name,
    count(line_id) - count(x) AS missing_count,
    count(x) FILTER (regexp_full_match(x, '[+-]?[0-9]+')) AS whole_count,
    count(x) FILTER (regexp_full_match(x, '[+-]?[0-9]+\.[0-9]+')) AS decimal_count,
    count(x) - whole_count - decimal_count AS text_count,
    CASE
        WHEN text_count > 0 OR count(x) = 0 THEN 'string'
        WHEN decimal_count > 0 THEN 'decimal'
        ELSE 'whole'
    END AS inferred_type
FROM header
LEFT JOIN cells ON place = field_position
GROUP BY field_position, field_name
