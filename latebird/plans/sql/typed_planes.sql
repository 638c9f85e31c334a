-- The aircraft register with its date and year converted from text.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            AND issue_date NOT LIKE '%0000'
        THEN try_strptime(issue_date, '%m/%d/%Y')::DATE END AS issue_date,
    CASE WHEN regexp_full_match(manufacture_year, '[0-9]{4}')
        THEN nullif(manufacture_year::INT, 0) END AS manufacture_year
)
FROM planes
