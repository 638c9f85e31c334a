-- Right and wrong late calls from quoted chances and from quoted minutes.
-- with: settled_forecasts
WITH calls AS (
    SELECT forecaster, late, quoted_chance > 0.5 AS chance, quoted_minutes > 15 AS minutes
    FROM settled_forecasts
    WHERE quoted_chance IS NOT NULL AND quoted_minutes IS NOT NULL
)
SELECT
    forecaster, approach,
    count(*) FILTER (says_late AND late) AS true_late,
    count(*) FILTER (says_late AND NOT late) AS false_late,
    count(*) FILTER (NOT says_late AND NOT late) AS true_on_time,
    count(*) FILTER (NOT says_late AND late) AS false_on_time,
    true_late / nullif(true_late + false_late, 0) AS late_precision,
    true_late / nullif(true_late + false_on_time, 0) AS late_recall
FROM (UNPIVOT calls ON chance, minutes INTO NAME approach VALUE says_late)
GROUP BY forecaster, approach
