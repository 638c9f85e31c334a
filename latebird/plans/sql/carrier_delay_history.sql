-- Each carrier's daily series with its mean over the previous 120 days.
-- with: carrier_days
SELECT d.*, round(avg(p.daily_mean_delay)::DECIMAL(38, 8), 2)::DOUBLE AS carrier_trailing_delay
FROM carrier_days AS d
LEFT JOIN carrier_days AS p
    ON p.unique_carrier = d.unique_carrier AND d.flight_date - p.flight_date BETWEEN 1 AND 120
GROUP BY ALL
