-- Daily mean of every measurement per station and a 30-day trailing mean of temperature.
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
)

, d AS (SELECT station_id, CAST(date AS DATE) AS day, avg(temperature_2m) AS temperature_2m, avg(apparent_temperature) AS apparent_temperature, avg(weather_code) AS weather_code, avg(wind_speed_10m) AS wind_speed_10m, avg(rain) AS rain, avg(precipitation) AS precipitation, avg(relative_humidity_2m) AS relative_humidity_2m, avg(cloud_cover) AS cloud_cover, avg(surface_pressure) AS surface_pressure, avg(dew_point_2m) AS dew_point_2m, avg(shortwave_radiation) AS shortwave_radiation FROM r GROUP BY 1, 2)
, cal AS (
  SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT station_id, CAST(min(day) AS TIMESTAMP) AS lo, CAST(max(day) AS TIMESTAMP) AS hi FROM d GROUP BY 1)
)
, f AS (SELECT cal.station_id, cal.day AS date, d.temperature_2m, d.apparent_temperature, d.weather_code, d.wind_speed_10m, d.rain, d.precipitation, d.relative_humidity_2m, d.cloud_cover, d.surface_pressure, d.dew_point_2m, d.shortwave_radiation FROM cal LEFT JOIN d ON cal.station_id = d.station_id AND cal.day = d.day)
SELECT *, CASE WHEN count(temperature_2m) OVER w30 = 30 THEN avg(temperature_2m) OVER w30 END AS temperature_2m_rolling30
FROM f WINDOW w30 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
