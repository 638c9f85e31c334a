-- The smoothed late rates of each flight's states, learned before November 2004.
-- with: dated_flights, route_geography
WITH marked AS (
    SELECT
        flight_id, origin_state, dest_state,
        CASE WHEN flight_date < DATE '2004-11-01' THEN (arr_delay > 15)::INT END AS late
    FROM dated_flights
    JOIN route_geography USING (flight_id)
)
SELECT
    flight_id,
    late IS NOT NULL AS is_train,
    CASE WHEN origin_state IS NULL THEN overall
        ELSE (coalesce(sum(late) OVER o, 0) + 100 * overall) / (count(late) OVER o + 100)
    END AS origin_state_rate,
    CASE WHEN dest_state IS NULL THEN overall
        ELSE (coalesce(sum(late) OVER d, 0) + 100 * overall) / (count(late) OVER d + 100)
    END AS dest_state_rate
FROM (SELECT *, avg(late) OVER () AS overall FROM marked)
WINDOW o AS (PARTITION BY origin_state), d AS (PARTITION BY dest_state)
