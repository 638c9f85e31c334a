-- Each flight's part of the day, and its hour and weekday on a circle.
-- with: dated_flights
SELECT
    flight_id,
    CASE
        WHEN dep_hour BETWEEN 4 AND 7 THEN 'early_morning'
        WHEN dep_hour BETWEEN 8 AND 11 THEN 'morning'
        WHEN dep_hour BETWEEN 12 AND 16 THEN 'afternoon'
        WHEN dep_hour BETWEEN 17 AND 20 THEN 'evening'
        WHEN dep_hour BETWEEN 0 AND 23 THEN 'night'
    END AS day_band,
    round(sin(hour_angle), 6) AS hour_sin,
    round(cos(hour_angle), 6) AS hour_cos,
    round(sin(weekday_angle), 6) AS weekday_sin,
    round(cos(weekday_angle), 6) AS weekday_cos
FROM (
    SELECT
        *,
        CASE WHEN dep_hour BETWEEN 0 AND 23 THEN 2 * pi() * dep_hour / 24 END AS hour_angle,
        CASE WHEN day_of_week BETWEEN 1 AND 7
            THEN 2 * pi() * (day_of_week - 1) / 7 END AS weekday_angle
    FROM dated_flights
)
