-- Each flight's states, with rare ones merged, and their regions.
-- with: route_geography
WITH regions AS (
    SELECT
        state_code,
        CASE avg(longitude) < -100 WHEN true THEN 'west' WHEN false THEN 'east' END AS region
    FROM airports
    GROUP BY ALL
),
counted AS (
    SELECT
        *,
        nullif(count(origin_state) OVER (PARTITION BY origin_state), 0) AS leaving,
        nullif(count(dest_state) OVER (PARTITION BY dest_state), 0) AS arriving
    FROM route_geography
)
SELECT
    flight_id,
    leaving AS origin_state_flights,
    CASE WHEN leaving < 10000 THEN 'OTHER' ELSE origin_state END AS origin_group,
    o.region AS origin_region,
    arriving AS dest_state_flights,
    CASE WHEN arriving < 10000 THEN 'OTHER' ELSE dest_state END AS dest_group,
    d.region AS dest_region
FROM counted
LEFT JOIN regions AS o ON origin_state = o.state_code
LEFT JOIN regions AS d ON dest_state = d.state_code
