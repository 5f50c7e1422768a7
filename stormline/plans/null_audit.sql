-- Missing values (NULL or NaN) per archive column over all stored rows.
SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'temperature_2m' AS column_name, count(*) FILTER (WHERE temperature_2m IS NULL OR isnan(temperature_2m)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'apparent_temperature' AS column_name, count(*) FILTER (WHERE apparent_temperature IS NULL OR isnan(apparent_temperature)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'weather_code' AS column_name, count(*) FILTER (WHERE weather_code IS NULL OR isnan(weather_code)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'wind_speed_10m' AS column_name, count(*) FILTER (WHERE wind_speed_10m IS NULL OR isnan(wind_speed_10m)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'rain' AS column_name, count(*) FILTER (WHERE rain IS NULL OR isnan(rain)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'precipitation' AS column_name, count(*) FILTER (WHERE precipitation IS NULL OR isnan(precipitation)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'relative_humidity_2m' AS column_name, count(*) FILTER (WHERE relative_humidity_2m IS NULL OR isnan(relative_humidity_2m)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'cloud_cover' AS column_name, count(*) FILTER (WHERE cloud_cover IS NULL OR isnan(cloud_cover)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'surface_pressure' AS column_name, count(*) FILTER (WHERE surface_pressure IS NULL OR isnan(surface_pressure)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'dew_point_2m' AS column_name, count(*) FILTER (WHERE dew_point_2m IS NULL OR isnan(dew_point_2m)) AS n_missing, count(*) AS n_rows FROM hourly_weather
UNION ALL
SELECT 'shortwave_radiation' AS column_name, count(*) FILTER (WHERE shortwave_radiation IS NULL OR isnan(shortwave_radiation)) AS n_missing, count(*) AS n_rows FROM hourly_weather
