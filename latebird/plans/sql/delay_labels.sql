-- Each flight's three delay labels.
SELECT
    flight_id,
    (arr_delay > 15)::INT AS is_delayed,
    CASE
        WHEN arr_delay <= 15 THEN 'on_time'
        WHEN arr_delay <= 60 THEN 'small'
        WHEN arr_delay > 60 THEN 'large'
    END AS delay_band,
    CASE WHEN cancelled = 1 OR diverted = 1 THEN 1 ELSE is_delayed END AS is_delayed_or_disrupted
FROM flights
