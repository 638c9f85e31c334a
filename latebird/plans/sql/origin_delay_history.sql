-- Each flight's 90-day origin history and the number of days in it.
-- with: dated_flights, origin_daily_delay
WITH counted AS (
    SELECT d.*, count(p.daily_mean_delay) AS days_used
    FROM origin_daily_delay AS d
    JOIN origin_daily_delay AS p
        ON p.origin = d.origin AND d.flight_date - p.flight_date BETWEEN 1 AND 90
    GROUP BY ALL
)
SELECT flight_id, coalesce(days_used, 0)::INT AS history_days, origin_trailing_delay
FROM dated_flights
LEFT JOIN counted USING (origin, flight_date)
