-- The good flight lines as a flights table.
-- with: checked_flight_lines
SELECT
    line_id AS flight_id,
    f[1]::INT AS flight_year, f[2]::INT AS flight_month, f[3]::INT AS day_of_month,
    f[4]::INT AS day_of_week, f[5]::INT AS dep_time, f[6]::INT AS crs_dep_time,
    f[7]::INT AS arr_time, f[8]::INT AS crs_arr_time, f[9] AS unique_carrier,
    f[10]::INT AS flight_num, f[11] AS tail_num, f[12]::INT AS actual_elapsed_time,
    f[13]::INT AS crs_elapsed_time, f[14]::INT AS air_time, f[15]::DOUBLE AS arr_delay,
    f[16]::DOUBLE AS dep_delay, f[17] AS origin, f[18] AS dest, f[19]::INT AS distance,
    f[20]::INT AS taxi_in, f[21]::INT AS taxi_out, f[22]::INT AS cancelled,
    f[23] AS cancellation_code, f[24]::INT AS diverted, f[25]::INT AS carrier_delay,
    f[26]::INT AS weather_delay, f[27]::INT AS nas_delay, f[28]::INT AS security_delay,
    f[29]::INT AS late_aircraft_delay
FROM checked_flight_lines
WHERE status = 'good'
