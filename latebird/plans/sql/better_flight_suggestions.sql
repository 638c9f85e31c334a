-- For each request, the best flight on its route and day by a carrier with a lower record.
-- with: dated_flights, request_records
WITH requests AS (
    FROM (SELECT DISTINCT *, requested_at::DATE AS request_day FROM booking_requests)
    LEFT JOIN request_records USING (request_day, unique_carrier)
),
best AS (
    SELECT r.request_id, f.flight_id, f.unique_carrier, f.crs_dep_time, rival.record
    FROM requests AS r
    JOIN dated_flights AS f USING (origin, dest, flight_date)
    JOIN request_records AS rival
        ON rival.request_day = r.request_day AND rival.unique_carrier = f.unique_carrier
    WHERE f.crs_dep_time IS NOT NULL AND rival.record < r.record
    QUALIFY row_number() OVER (
        PARTITION BY r.request_id ORDER BY rival.record, f.crs_dep_time, f.flight_id
    ) = 1
)
SELECT
    request_id,
    requests.record AS requested_record,
    best.flight_id AS suggested_flight_id,
    best.unique_carrier AS suggested_carrier,
    best.crs_dep_time AS suggested_dep_time,
    best.record AS suggested_record
FROM requests
LEFT JOIN best USING (request_id)
