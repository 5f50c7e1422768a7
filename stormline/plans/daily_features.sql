-- The forest's training table: lags, rolling means, normals, heatwave state, imputed means, target.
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
), a AS (
  SELECT *,
  lead(temp_max, 1) OVER w AS target,
  lag(temp_max, 1) OVER w AS temp_max_lag1,
  lag(temp_max, 2) OVER w AS temp_max_lag2,
  lag(temp_max, 3) OVER w AS temp_max_lag3,
  lag(temp_max, 4) OVER w AS temp_max_lag4,
  lag(temp_max, 5) OVER w AS temp_max_lag5,
  lag(temp_max, 6) OVER w AS temp_max_lag6,
  lag(temp_max, 7) OVER w AS temp_max_lag7,
  lag(temp_min, 1) OVER w AS temp_min_lag1,
  lag(temp_min, 2) OVER w AS temp_min_lag2,
  lag(temp_min, 3) OVER w AS temp_min_lag3,
  CASE WHEN count(temp_max) OVER w3 = 3 THEN avg(temp_max) OVER w3 END AS temp_max_rolling3,
  CASE WHEN count(temp_max) OVER w7 = 7 THEN avg(temp_max) OVER w7 END AS temp_max_rolling7,
  CASE WHEN count(temp_min) OVER w3 = 3 THEN avg(temp_min) OVER w3 END AS temp_min_rolling3,
  temp_max - temp_min AS amplitude_thermique,
  lag(temp_max - temp_min, 1) OVER w AS amplitude_lag1,
  sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
  cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
  CAST(month(date) AS INTEGER) AS month,
  avg(temp_max) OVER (PARTITION BY station_id, strftime(date, '%m-%d')) AS normale_climatologique,
  CASE WHEN temp_max > 33 AND temp_min > 18 THEN 1 ELSE 0 END AS flag_canicule
  FROM s
  WINDOW w AS (PARTITION BY station_id ORDER BY date),
         w3 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), g AS (
  SELECT *, sum(CASE WHEN flag_canicule = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY date) AS grp FROM a
), h AS (
  SELECT *,
  CAST(CASE WHEN flag_canicule = 1 THEN count(*) FILTER (WHERE flag_canicule = 1) OVER (PARTITION BY station_id, grp ORDER BY date) ELSE 0 END AS BIGINT) AS jours_canicule_consecutifs,
  coalesce(apparent_temp_mean, median(apparent_temp_mean) OVER (PARTITION BY station_id, month)) AS apparent_m,
  coalesce(pressure_mean, median(pressure_mean) OVER (PARTITION BY station_id, month)) AS pressure_m,
  coalesce(dew_point_mean, median(dew_point_mean) OVER (PARTITION BY station_id, month)) AS dew_m,
  coalesce(radiation_mean, median(radiation_mean) OVER (PARTITION BY station_id, month)) AS radiation_m
  FROM g
), i AS (
  SELECT *,
  coalesce(apparent_m, median(apparent_m) OVER (PARTITION BY station_id)) AS apparent_f,
  coalesce(pressure_m, median(pressure_m) OVER (PARTITION BY station_id)) AS pressure_f,
  coalesce(dew_m, median(dew_m) OVER (PARTITION BY station_id)) AS dew_f,
  coalesce(radiation_m, median(radiation_m) OVER (PARTITION BY station_id)) AS radiation_f
  FROM h
)
SELECT station_id, date, temp_max, temp_min, temp_mean, humidity_mean, wind_mean, cloud_mean, rain_sum,
  apparent_f AS apparent_temp_mean, pressure_f AS pressure_mean, precip_sum, dew_f AS dew_point_mean,
  radiation_f AS radiation_mean,
  temp_max_lag1, temp_max_lag2, temp_max_lag3, temp_max_lag4, temp_max_lag5, temp_max_lag6, temp_max_lag7,
  temp_min_lag1, temp_min_lag2, temp_min_lag3, temp_max_rolling3, temp_max_rolling7, temp_min_rolling3,
  amplitude_thermique, amplitude_lag1, doy_sin, doy_cos, month, normale_climatologique,
  temp_max - normale_climatologique AS ecart_normale, flag_canicule, jours_canicule_consecutifs, target
FROM i
WHERE target IS NOT NULL AND temp_max_lag1 IS NOT NULL AND temp_max_lag2 IS NOT NULL AND temp_max_lag3 IS NOT NULL
  AND temp_max_lag4 IS NOT NULL AND temp_max_lag5 IS NOT NULL AND temp_max_lag6 IS NOT NULL
  AND temp_max_lag7 IS NOT NULL AND temp_min_lag1 IS NOT NULL AND temp_min_lag2 IS NOT NULL
  AND temp_min_lag3 IS NOT NULL AND amplitude_lag1 IS NOT NULL AND temp_max_rolling3 IS NOT NULL
  AND temp_max_rolling7 IS NOT NULL AND temp_min_rolling3 IS NOT NULL
