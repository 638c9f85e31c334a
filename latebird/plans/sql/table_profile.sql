-- Every column of the three input tables with its type and nulls.
WITH described AS (
    SELECT 'flights' AS table_name, *, row_number() OVER () AS place FROM (DESCRIBE flights)
    UNION ALL SELECT 'airports', *, row_number() OVER () FROM (DESCRIBE airports)
    UNION ALL SELECT 'planes', *, row_number() OVER () FROM (DESCRIBE planes)
),
counted AS (
    SELECT count(*) AS row_count, count(COLUMNS(*)) FROM flights
    UNION ALL BY NAME SELECT count(*) AS row_count, count(COLUMNS(*)) FROM airports
    UNION ALL BY NAME SELECT count(*) AS row_count, count(COLUMNS(*)) FROM planes
)
SELECT
    table_name, column_name,
    place::INT AS column_position,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(column_type) END AS data_type,
    row_count,
    row_count - present AS null_count,
    null_count / nullif(row_count, 0) AS null_fraction
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present)
JOIN described USING (column_name)
