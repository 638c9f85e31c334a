-- Each origin's daily series with its mean over the previous 90 days.
-- with: origin_days
SELECT d.*, round(avg(p.daily_mean_delay)::DECIMAL(38, 8), 2)::DOUBLE AS origin_trailing_delay
FROM origin_days AS d
LEFT JOIN origin_days AS p
    ON p.origin = d.origin AND d.flight_date - p.flight_date BETWEEN 1 AND 90
GROUP BY ALL
