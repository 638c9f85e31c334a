-- Each carrier's month: traffic, disruptions, delay and rank by punctuality.
WITH months AS (
    SELECT
        flight_year, flight_month, unique_carrier, carrier_name,
        count(*) AS flight_count,
        count(*) FILTER (cancelled = 1 OR diverted = 1) AS disrupted_count,
        avg(arr_delay) AS mean_delay,
        count(*) FILTER (arr_delay > 15) / nullif(count(arr_delay), 0) AS late_rate
    FROM flights
    LEFT JOIN carriers ON unique_carrier = carrier_code
    WHERE unique_carrier IS NOT NULL
    GROUP BY ALL
)
SELECT
    flight_year, flight_month, m.unique_carrier, m.carrier_name, m.flight_count,
    100 * any_value(m.flight_count) / sum(rival.flight_count) AS share_pct,
    m.disrupted_count, m.mean_delay, m.late_rate,
    (1 + sum((rival.late_rate < m.late_rate)::INT))::INT AS punctuality_rank
FROM months AS m
JOIN months AS rival USING (flight_year, flight_month)
GROUP BY ALL
