-- Each forecaster's AUC, from the mean rank of its late forecasts.
-- with: settled_forecasts
WITH ranked AS (
    SELECT
        forecaster, late,
        rank() OVER (PARTITION BY forecaster ORDER BY quoted_chance)
            + (count(*) OVER (PARTITION BY forecaster, quoted_chance) - 1) / 2 AS mid_rank
    FROM settled_forecasts
    WHERE quoted_chance IS NOT NULL
)
SELECT
    forecaster,
    count(*) FILTER (late) AS late_count,
    count(*) FILTER (NOT late) AS on_time_count,
    (avg(mid_rank) FILTER (late) - (late_count + 1) / 2) / nullif(on_time_count, 0) AS auc
FROM ranked
GROUP BY forecaster
