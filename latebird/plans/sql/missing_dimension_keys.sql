-- The airport codes and tail numbers that flights use and their tables lack.
-- with: placed_airports
SELECT
    key_column, key_value,
    count(*) AS flight_count,
    count(*) OVER (PARTITION BY key_column) AS missing_keys
FROM (
    SELECT 'origin' AS key_column, origin AS key_value
    FROM flights ANTI JOIN placed_airports ON origin = iata
    UNION ALL SELECT 'dest', dest FROM flights ANTI JOIN placed_airports ON dest = iata
    UNION ALL SELECT 'tail_num', tail_num FROM flights ANTI JOIN planes ON tail_num = tailnum
)
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
