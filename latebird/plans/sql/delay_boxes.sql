-- Box-plot statistics of arrival delay by month, by weekday and by carrier.
WITH grouped AS (
    SELECT 'flight_month' AS grouped_by, flight_month::VARCHAR AS member, arr_delay FROM flights
    UNION ALL SELECT 'day_of_week', day_of_week::VARCHAR, arr_delay FROM flights
    UNION ALL SELECT 'unique_carrier', unique_carrier, arr_delay FROM flights
),
boxes AS (
    SELECT grouped_by, member, quantile_cont(arr_delay, [0.25, 0.5, 0.75]) AS q
    FROM grouped
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        arr_delay NOT BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS outlier
    FROM grouped
    JOIN boxes USING (grouped_by, member)
    WHERE arr_delay IS NOT NULL
)
SELECT
    grouped_by, member,
    count(*) AS flight_count,
    q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(arr_delay) FILTER (NOT outlier) AS lower_whisker,
    max(arr_delay) FILTER (NOT outlier) AS upper_whisker,
    count(*) FILTER (outlier) AS outlier_count
FROM judged
GROUP BY ALL
