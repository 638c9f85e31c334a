-- The errors of each forecaster's quoted minutes.
-- with: settled_forecasts
SELECT
    forecaster,
    count(*) AS forecast_count,
    avg(abs(quoted_minutes - arr_delay)) AS mae,
    sqrt(avg((quoted_minutes - arr_delay) ** 2)) AS rmse,
    1 - avg((quoted_minutes - arr_delay) ** 2) / nullif(var_pop(arr_delay), 0) AS r2
FROM settled_forecasts
WHERE quoted_minutes IS NOT NULL
GROUP BY forecaster
