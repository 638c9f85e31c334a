-- The federal holidays and observed days of the years flown.
-- with: dated_flights
WITH days AS (
    SELECT (make_date(y, 1, 1) + n::INT) AS d
    FROM (SELECT DISTINCT year(flight_date) AS y FROM dated_flights), range(366) AS steps (n)
    WHERE year(make_date(y, 1, 1) + n::INT) = y
),
shifted AS (
    SELECT d, d AS actual FROM days
    UNION ALL SELECT d, d + 1 FROM days WHERE isodow(d) = 5
    UNION ALL SELECT d, d - 1 FROM days WHERE isodow(d) = 1
)
SELECT d AS holiday_date, d <> actual AS is_observed
FROM shifted
WHERE strftime(actual, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
    OR (strftime(actual, '%m-%d') = '06-19' AND year(actual) >= 2021)
UNION ALL
SELECT d, false
FROM days
WHERE (month(d) = 1 AND isodow(d) = 1 AND ceil(day(d) / 7) = 3 AND year(d) >= 1986)
    OR (month(d) = 2 AND isodow(d) = 1 AND ceil(day(d) / 7) = 3)
    OR (month(d) = 5 AND isodow(d) = 1 AND month(d + 7) = 6)
    OR (month(d) = 9 AND isodow(d) = 1 AND ceil(day(d) / 7) = 1)
    OR (month(d) = 10 AND isodow(d) = 1 AND ceil(day(d) / 7) = 2)
    OR (month(d) = 11 AND isodow(d) = 4 AND ceil(day(d) / 7) = 4)
