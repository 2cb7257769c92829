SELECT location_id, name AS city, latitude, longitude,
       'temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation,weathercode' AS hourly,
       7 AS past_days, 1 AS forecast_days, 'UTC' AS timezone
FROM locations
