-- The levels of the model table's categorical features and of its class label.
-- with: model_table
WITH texts AS (
    SELECT COLUMNS([
        'flight_month', 'day_of_week', 'dep_hour', 'arr_hour', 'unique_carrier', 'is_holiday',
        'is_weekend', 'is_extended_weekend', 'week_of_month', 'origin_state', 'dest_state',
        'same_state', 'is_delayed'
    ])::VARCHAR
    FROM model_table
)
SELECT
    column_name, value_text,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM texts) AS share,
    count(*) OVER (PARTITION BY column_name) AS level_count
FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value_text)
GROUP BY column_name, value_text
