-- Named forecasts with the delay that their flight then had.
SELECT forecaster, quoted_chance, quoted_minutes, arr_delay, arr_delay > 15 AS late
FROM forecast_log
JOIN flights USING (flight_id)
WHERE forecaster IS NOT NULL AND arr_delay IS NOT NULL
