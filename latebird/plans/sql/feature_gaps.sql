-- The nulls of each feature among the flights that reach the last cleaning step.
-- with: located_features
WITH known AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (
        flight_id, flight_date, is_delayed, delay_minutes
    )))
    FROM located_features
    WHERE delay_minutes IS NOT NULL
)
SELECT
    feature, row_count,
    row_count - present AS null_count,
    null_count / nullif(row_count, 0) AS null_fraction
FROM (UNPIVOT known ON COLUMNS(* EXCLUDE (row_count)) INTO NAME feature VALUE present)
