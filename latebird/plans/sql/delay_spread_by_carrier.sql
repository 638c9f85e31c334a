-- Box-plot statistics of arrival delay for three carriers.
-- with: delay_boxes
SELECT member AS unique_carrier, * EXCLUDE (grouped_by, member)
FROM delay_boxes
WHERE grouped_by = 'unique_carrier' AND member IN ('OO', 'NW', 'WN')
