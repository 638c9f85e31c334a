-- Each flight's carrier as a percentage of all flights with a carrier.
SELECT
    flight_id,
    unique_carrier,
    CASE WHEN unique_carrier IS NOT NULL
        THEN 100 * count(*) OVER (PARTITION BY unique_carrier) / count(unique_carrier) OVER ()
    END AS carrier_share_pct
FROM flights
