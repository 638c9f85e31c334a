-- The errors of trailing delays of several lengths, taken as predictions.
-- with: dated_flights
WITH settings AS (
    SELECT *
    FROM unnest(['origin', 'unique_carrier']) AS k (key_column),
        unnest([7, 30, 60, 90, 120, 180]) AS w (window_days)
),
keyed AS (
    SELECT 'origin' AS key_column, origin AS code, flight_date, arr_delay FROM dated_flights
    UNION ALL SELECT 'unique_carrier', unique_carrier, flight_date, arr_delay FROM dated_flights
),
days AS (SELECT key_column, code, flight_date, avg(arr_delay) AS delay FROM keyed GROUP BY ALL),
predictions AS (
    SELECT key_column, window_days, code, d.flight_date, avg(p.delay) AS predicted
    FROM days AS d
    JOIN days AS p USING (key_column, code)
    JOIN settings USING (key_column)
    WHERE d.flight_date - p.flight_date BETWEEN 1 AND window_days
    GROUP BY ALL
),
misses AS (
    SELECT key_column, window_days, predicted - arr_delay AS miss
    FROM keyed
    JOIN predictions USING (key_column, code, flight_date)
)
SELECT
    key_column, window_days,
    count(miss) AS scored_flights, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM settings
LEFT JOIN misses USING (key_column, window_days)
GROUP BY ALL
