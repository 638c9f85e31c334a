-- Every flight line with its fields, its first misfit number and its status.
WITH fields AS (
    SELECT *, [nullif(nullif(x, ''), 'NA') FOR x IN string_split(line_text, ',')] AS f
    FROM flight_lines
)
SELECT
    *,
    list_position(list_transform(f, lambda x, i: CASE
        WHEN x IS NULL OR i IN (9, 11, 17, 18, 23) THEN true
        WHEN i IN (15, 16) THEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
        ELSE regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INT) IS NOT NULL
    END), false) AS misfit,
    CASE
        WHEN line_text IN ('', 'Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,'
            || 'CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,'
            || 'AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,'
            || 'CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,'
            || 'LateAircraftDelay')
            THEN 'skipped'
        WHEN len(f) = 29 AND misfit IS NULL THEN 'good'
        ELSE 'bad'
    END AS status
FROM fields
