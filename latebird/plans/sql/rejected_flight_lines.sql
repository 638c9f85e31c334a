-- The bad flight lines with their place and reason.
-- with: checked_flight_lines
SELECT
    line_id, file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number,
    len(f)::INT AS field_count,
    CASE
        WHEN len(f) < 29 THEN 'too_few_fields'
        WHEN len(f) > 29 THEN 'too_many_fields'
        ELSE 'bad_number'
    END AS reason,
    CASE WHEN len(f) = 29 THEN misfit END AS bad_field,
    line_text
FROM checked_flight_lines
QUALIFY status = 'bad'
