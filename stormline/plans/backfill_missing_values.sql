-- Stored readings that gain measurements from landed responses, after filling.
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
, f AS (
  SELECT station_id, date,
    first(temperature_2m ORDER BY fetched_at, payload_id) FILTER (WHERE temperature_2m IS NOT NULL) AS temperature_2m,
    first(apparent_temperature ORDER BY fetched_at, payload_id) FILTER (WHERE apparent_temperature IS NOT NULL) AS apparent_temperature,
    first(weather_code ORDER BY fetched_at, payload_id) FILTER (WHERE weather_code IS NOT NULL) AS weather_code,
    first(wind_speed_10m ORDER BY fetched_at, payload_id) FILTER (WHERE wind_speed_10m IS NOT NULL) AS wind_speed_10m,
    first(rain ORDER BY fetched_at, payload_id) FILTER (WHERE rain IS NOT NULL) AS rain,
    first(precipitation ORDER BY fetched_at, payload_id) FILTER (WHERE precipitation IS NOT NULL) AS precipitation,
    first(relative_humidity_2m ORDER BY fetched_at, payload_id) FILTER (WHERE relative_humidity_2m IS NOT NULL) AS relative_humidity_2m,
    first(cloud_cover ORDER BY fetched_at, payload_id) FILTER (WHERE cloud_cover IS NOT NULL) AS cloud_cover,
    first(surface_pressure ORDER BY fetched_at, payload_id) FILTER (WHERE surface_pressure IS NOT NULL) AS surface_pressure,
    first(dew_point_2m ORDER BY fetched_at, payload_id) FILTER (WHERE dew_point_2m IS NOT NULL) AS dew_point_2m,
    first(shortwave_radiation ORDER BY fetched_at, payload_id) FILTER (WHERE shortwave_radiation IS NOT NULL) AS shortwave_radiation
  FROM e GROUP BY 1, 2
), c AS (
  SELECT r.station_id, r.date,
    coalesce(r.temperature_2m, f.temperature_2m) AS temperature_2m,
    coalesce(r.apparent_temperature, f.apparent_temperature) AS apparent_temperature,
    coalesce(r.weather_code, f.weather_code) AS weather_code,
    coalesce(r.wind_speed_10m, f.wind_speed_10m) AS wind_speed_10m,
    coalesce(r.rain, f.rain) AS rain,
    coalesce(r.precipitation, f.precipitation) AS precipitation,
    coalesce(r.relative_humidity_2m, f.relative_humidity_2m) AS relative_humidity_2m,
    coalesce(r.cloud_cover, f.cloud_cover) AS cloud_cover,
    coalesce(r.surface_pressure, f.surface_pressure) AS surface_pressure,
    coalesce(r.dew_point_2m, f.dew_point_2m) AS dew_point_2m,
    coalesce(r.shortwave_radiation, f.shortwave_radiation) AS shortwave_radiation,
    list_filter([
      CASE WHEN r.apparent_temperature IS NULL AND f.apparent_temperature IS NOT NULL THEN 'apparent_temperature' END,
      CASE WHEN r.cloud_cover IS NULL AND f.cloud_cover IS NOT NULL THEN 'cloud_cover' END,
      CASE WHEN r.dew_point_2m IS NULL AND f.dew_point_2m IS NOT NULL THEN 'dew_point_2m' END,
      CASE WHEN r.precipitation IS NULL AND f.precipitation IS NOT NULL THEN 'precipitation' END,
      CASE WHEN r.rain IS NULL AND f.rain IS NOT NULL THEN 'rain' END,
      CASE WHEN r.relative_humidity_2m IS NULL AND f.relative_humidity_2m IS NOT NULL THEN 'relative_humidity_2m' END,
      CASE WHEN r.shortwave_radiation IS NULL AND f.shortwave_radiation IS NOT NULL THEN 'shortwave_radiation' END,
      CASE WHEN r.surface_pressure IS NULL AND f.surface_pressure IS NOT NULL THEN 'surface_pressure' END,
      CASE WHEN r.temperature_2m IS NULL AND f.temperature_2m IS NOT NULL THEN 'temperature_2m' END,
      CASE WHEN r.weather_code IS NULL AND f.weather_code IS NOT NULL THEN 'weather_code' END,
      CASE WHEN r.wind_speed_10m IS NULL AND f.wind_speed_10m IS NOT NULL THEN 'wind_speed_10m' END
    ], lambda x: x IS NOT NULL) AS filled
  FROM r JOIN f ON f.station_id = r.station_id AND f.date = r.date
)
SELECT * FROM c WHERE len(filled) > 0
