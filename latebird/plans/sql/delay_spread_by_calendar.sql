-- Box-plot statistics of arrival delay by month and by weekday.
-- with: delay_boxes
SELECT grouped_by, member::INT AS group_value, * EXCLUDE (grouped_by, member)
FROM delay_boxes
WHERE grouped_by <> 'unique_carrier'
