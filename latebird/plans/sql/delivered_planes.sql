-- The last good line of each tail number, as text.
WITH fields AS (
    SELECT line_id, [nullif(nullif(x, ''), 'NA') FOR x IN string_split(line_text, ',')] AS f
    FROM plane_lines
    WHERE line_text
        <> 'tailnum,type,manufacturer,issue_date,model,status,aircraft_type,engine_type,year'
)
SELECT
    f[1] AS tailnum, f[2] AS owner_type, f[3] AS manufacturer, f[4] AS issue_date,
    f[5] AS model_name, f[6] AS reg_status, f[7] AS aircraft_type, f[8] AS engine_type,
    f[9] AS manufacture_year
FROM fields
WHERE len(f) <= 9 AND f[1] IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY f[1])
