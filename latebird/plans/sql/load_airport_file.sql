-- The last good line of each airport code, typed.
WITH fields AS (
    SELECT line_id, [
        nullif(nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, ''), 'NA')
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM airport_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}')
        AND line_text <> '"iata","airport","city","state","country","lat","long"'
)
SELECT
    f[1] AS iata, f[2] AS airport_name, f[3] AS city, f[4] AS state_code, f[5] AS country,
    f[6]::DOUBLE AS latitude, f[7]::DOUBLE AS longitude
FROM fields
WHERE f[1] IS NOT NULL
    AND regexp_full_match(coalesce(f[6], '0'), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(coalesce(f[7], '0'), '[+-]?[0-9]+(\.[0-9]+)?')
QUALIFY line_id = max(line_id) OVER (PARTITION BY f[1])
