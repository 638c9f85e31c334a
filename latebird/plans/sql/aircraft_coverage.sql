-- The flights that lack each aircraft attribute.
SELECT
    attribute,
    count(*) AS flight_count,
    count(*) - count(tailnum) AS unmatched_count,
    count(tailnum) - count(value) AS blank_count,
    1 - count(value) / count(*) AS missing_fraction
FROM (FROM flights LEFT JOIN planes ON tail_num = tailnum)
UNPIVOT INCLUDE NULLS (
    value FOR attribute IN (owner_type, aircraft_type, engine_type, manufacture_year, reg_status)
)
GROUP BY attribute
