-- The most rain within 1, 6, 24 and 72 consecutive hours, per station and year.
WITH r AS (
  SELECT DISTINCT station_id, date,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
    CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS apparent_temperature,
    CASE WHEN isnan(weather_code) THEN NULL ELSE weather_code END AS weather_code,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover,
    CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END AS surface_pressure,
    CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END AS dew_point_2m,
    CASE WHEN isnan(shortwave_radiation) THEN NULL ELSE shortwave_radiation END AS shortwave_radiation
  FROM hourly_weather WHERE date IS NOT NULL
), h AS (
  SELECT station_id, date_trunc('hour', date) AS hour, avg(rain) AS amount FROM r WHERE rain IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT station_id, hour, 1 AS hours, round(sum(amount) OVER (PARTITION BY station_id ORDER BY hour RANGE BETWEEN INTERVAL 0 HOUR PRECEDING AND CURRENT ROW), 2) AS total FROM h
  UNION ALL
  SELECT station_id, hour, 6 AS hours, round(sum(amount) OVER (PARTITION BY station_id ORDER BY hour RANGE BETWEEN INTERVAL 5 HOUR PRECEDING AND CURRENT ROW), 2) AS total FROM h
  UNION ALL
  SELECT station_id, hour, 24 AS hours, round(sum(amount) OVER (PARTITION BY station_id ORDER BY hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW), 2) AS total FROM h
  UNION ALL
  SELECT station_id, hour, 72 AS hours, round(sum(amount) OVER (PARTITION BY station_id ORDER BY hour RANGE BETWEEN INTERVAL 71 HOUR PRECEDING AND CURRENT ROW), 2) AS total FROM h
)
SELECT station_id, CAST(year(hour) AS INTEGER) AS year, hours, max(total) AS max_rain,
  CAST(first(hour ORDER BY total DESC, hour) AS TIMESTAMP) AS last_hour, count(*) AS n_hours
FROM t GROUP BY 1, 2, 3
