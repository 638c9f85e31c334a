-- Each carrier's delay over the 120 days before each day on which requests were made.
-- with: carrier_days
SELECT
    request_day, unique_carrier,
    round(avg(daily_mean_delay)::DECIMAL(38, 8), 2)::DOUBLE AS record
FROM (SELECT DISTINCT requested_at::DATE AS request_day FROM booking_requests)
JOIN carrier_days ON request_day - flight_date BETWEEN 1 AND 120
GROUP BY ALL
