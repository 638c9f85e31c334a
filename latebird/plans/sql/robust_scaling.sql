-- Features centred and scaled by the exact quartiles of the flights before November 2004.
-- with: dated_model_rows
WITH numbers AS (
    SELECT flight_id, flight_date < DATE '2004-11-01' AS is_train, COLUMNS([
        'adjacent_hour_count', 'origin_trailing_delay', 'origin_state_airports', 'distance_km',
        'carrier_share_pct', 'carrier_trailing_delay', 'is_holiday'
    ])::DOUBLE
    FROM dated_model_rows
),
stacked AS (UNPIVOT numbers ON COLUMNS(* EXCLUDE (flight_id, is_train)) INTO NAME feature VALUE x),
quartiles AS (
    SELECT feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS q
    FROM stacked
    WHERE is_train
    GROUP BY ALL
),
scaled AS (
    SELECT *, (x - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS z
    FROM stacked
    LEFT JOIN quartiles USING (feature)
)
SELECT
    flight_id, is_train,
    max(z) FILTER (feature = 'adjacent_hour_count') AS adjacent_hour_count_scaled,
    max(z) FILTER (feature = 'origin_trailing_delay') AS origin_trailing_delay_scaled,
    max(z) FILTER (feature = 'origin_state_airports') AS origin_state_airports_scaled,
    max(z) FILTER (feature = 'distance_km') AS distance_km_scaled,
    max(z) FILTER (feature = 'carrier_share_pct') AS carrier_share_pct_scaled,
    max(z) FILTER (feature = 'carrier_trailing_delay') AS carrier_trailing_delay_scaled,
    max(z) FILTER (feature = 'is_holiday') AS is_holiday_scaled
FROM scaled
GROUP BY ALL
