-- Payload readings for stored station hours whose measurements differ from the stored row.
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
), r AS (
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

, single AS (SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY station_id, date) = 1)
, c AS (
  SELECT e.station_id, e.date, e.payload_id, e.fetched_at, list_filter([CASE WHEN e.apparent_temperature IS DISTINCT FROM s.apparent_temperature THEN 'apparent_temperature' END, CASE WHEN e.cloud_cover IS DISTINCT FROM s.cloud_cover THEN 'cloud_cover' END, CASE WHEN e.dew_point_2m IS DISTINCT FROM s.dew_point_2m THEN 'dew_point_2m' END, CASE WHEN e.precipitation IS DISTINCT FROM s.precipitation THEN 'precipitation' END, CASE WHEN e.rain IS DISTINCT FROM s.rain THEN 'rain' END, CASE WHEN e.relative_humidity_2m IS DISTINCT FROM s.relative_humidity_2m THEN 'relative_humidity_2m' END, CASE WHEN e.shortwave_radiation IS DISTINCT FROM s.shortwave_radiation THEN 'shortwave_radiation' END, CASE WHEN e.surface_pressure IS DISTINCT FROM s.surface_pressure THEN 'surface_pressure' END, CASE WHEN e.temperature_2m IS DISTINCT FROM s.temperature_2m THEN 'temperature_2m' END, CASE WHEN e.weather_code IS DISTINCT FROM s.weather_code THEN 'weather_code' END, CASE WHEN e.wind_speed_10m IS DISTINCT FROM s.wind_speed_10m THEN 'wind_speed_10m' END], lambda x: x IS NOT NULL) AS changed
  FROM e JOIN single s ON e.station_id = s.station_id AND e.date = s.date
)
SELECT station_id, date, payload_id, fetched_at, changed, CAST(len(changed) AS INTEGER) AS n_changed
FROM c WHERE len(changed) > 0
