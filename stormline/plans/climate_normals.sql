-- Mean daily maximum per station and MM-DD over all years.
WITH s AS (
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
), d AS (
  SELECT station_id, CAST(date AS DATE) AS day,
    max(temperature_2m) AS temp_max, min(temperature_2m) AS temp_min, avg(temperature_2m) AS temp_mean,
    avg(relative_humidity_2m) AS humidity_mean, avg(wind_speed_10m) AS wind_mean,
    avg(cloud_cover) AS cloud_mean, sum(rain) AS rain_sum,
    avg(apparent_temperature) AS apparent_temp_mean, avg(surface_pressure) AS pressure_mean,
    sum(precipitation) AS precip_sum, avg(dew_point_2m) AS dew_point_mean,
    avg(shortwave_radiation) AS radiation_mean
  FROM r GROUP BY 1, 2
), cal AS (
  SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT station_id, CAST(min(day) AS TIMESTAMP) AS lo, CAST(max(day) AS TIMESTAMP) AS hi FROM d GROUP BY 1)
)
SELECT cal.station_id, cal.day AS date, temp_max, temp_min, temp_mean, humidity_mean, wind_mean, cloud_mean,
  coalesce(rain_sum, 0) AS rain_sum, apparent_temp_mean, pressure_mean, coalesce(precip_sum, 0) AS precip_sum,
  dew_point_mean, radiation_mean
FROM cal LEFT JOIN d ON cal.station_id = d.station_id AND cal.day = d.day
)
SELECT station_id, strftime(date, '%m-%d') AS day_month, avg(temp_max) AS normale_climatologique
FROM s GROUP BY 1, 2
