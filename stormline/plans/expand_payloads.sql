-- Every valid landed response as one row per reading time, all variables kept.
WITH p AS (
  SELECT *, (end_s - start_s) // step_s AS n FROM payloads
  WHERE step_s > 0 AND end_s >= start_s AND (end_s - start_s) % step_s = 0
), v AS (
  SELECT * FROM p WHERE (temperature_2m IS NULL OR len(temperature_2m) = n) AND (apparent_temperature IS NULL OR len(apparent_temperature) = n) AND (weather_code IS NULL OR len(weather_code) = n) AND (wind_speed_10m IS NULL OR len(wind_speed_10m) = n) AND (rain IS NULL OR len(rain) = n) AND (precipitation IS NULL OR len(precipitation) = n) AND (relative_humidity_2m IS NULL OR len(relative_humidity_2m) = n) AND (cloud_cover IS NULL OR len(cloud_cover) = n) AND (surface_pressure IS NULL OR len(surface_pressure) = n) AND (dew_point_2m IS NULL OR len(dew_point_2m) = n) AND (shortwave_radiation IS NULL OR len(shortwave_radiation) = n) AND (snowfall IS NULL OR len(snowfall) = n)
), x AS (
  SELECT *, unnest(range(0, n)) AS i FROM v
), e AS (
  SELECT payload_id, station_id, fetched_at, make_timestamp((start_s + i * step_s) * 1000000) AS date,
  CASE WHEN isnan(temperature_2m[i + 1]) THEN NULL ELSE temperature_2m[i + 1] END AS temperature_2m,
  CASE WHEN isnan(apparent_temperature[i + 1]) THEN NULL ELSE apparent_temperature[i + 1] END AS apparent_temperature,
  CASE WHEN isnan(weather_code[i + 1]) THEN NULL ELSE weather_code[i + 1] END AS weather_code,
  CASE WHEN isnan(wind_speed_10m[i + 1]) THEN NULL ELSE wind_speed_10m[i + 1] END AS wind_speed_10m,
  CASE WHEN isnan(rain[i + 1]) THEN NULL ELSE rain[i + 1] END AS rain,
  CASE WHEN isnan(precipitation[i + 1]) THEN NULL ELSE precipitation[i + 1] END AS precipitation,
  CASE WHEN isnan(relative_humidity_2m[i + 1]) THEN NULL ELSE relative_humidity_2m[i + 1] END AS relative_humidity_2m,
  CASE WHEN isnan(cloud_cover[i + 1]) THEN NULL ELSE cloud_cover[i + 1] END AS cloud_cover,
  CASE WHEN isnan(surface_pressure[i + 1]) THEN NULL ELSE surface_pressure[i + 1] END AS surface_pressure,
  CASE WHEN isnan(dew_point_2m[i + 1]) THEN NULL ELSE dew_point_2m[i + 1] END AS dew_point_2m,
  CASE WHEN isnan(shortwave_radiation[i + 1]) THEN NULL ELSE shortwave_radiation[i + 1] END AS shortwave_radiation,
  CASE WHEN isnan(snowfall[i + 1]) THEN NULL ELSE snowfall[i + 1] END AS snowfall
  FROM x
)
SELECT * FROM e
