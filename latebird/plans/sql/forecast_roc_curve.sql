-- Every point of each forecaster's ROC curve.
-- with: settled_forecasts
WITH quoted AS (
    SELECT forecaster, quoted_chance, late FROM settled_forecasts WHERE quoted_chance IS NOT NULL
)
SELECT DISTINCT
    forecaster,
    dense_rank() OVER down_to - 1 AS point_number,
    quoted_chance AS threshold,
    count(*) FILTER (NOT late) OVER down_to / nullif(count(*) FILTER (NOT late) OVER whole, 0)
        AS false_positive_rate,
    count(*) FILTER (late) OVER down_to / nullif(count(*) FILTER (late) OVER whole, 0)
        AS true_positive_rate
FROM (FROM quoted UNION ALL SELECT DISTINCT forecaster, NULL, NULL FROM quoted)
WINDOW whole AS (PARTITION BY forecaster),
    down_to AS (PARTITION BY forecaster ORDER BY quoted_chance DESC NULLS FIRST)
