-- Box statistics of temperature per station and meteorological season, on complete rows.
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

, c AS (SELECT station_id, CAST((month(date) % 12 + 3) // 3 AS INTEGER) AS season, temperature_2m AS v FROM r WHERE temperature_2m IS NOT NULL AND apparent_temperature IS NOT NULL AND weather_code IS NOT NULL AND wind_speed_10m IS NOT NULL AND rain IS NOT NULL AND precipitation IS NOT NULL AND relative_humidity_2m IS NOT NULL AND cloud_cover IS NOT NULL AND surface_pressure IS NOT NULL AND dew_point_2m IS NOT NULL AND shortwave_radiation IS NOT NULL)
, q AS (SELECT station_id, season, count(*) AS n, min(v) AS min, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max FROM c GROUP BY 1, 2)
SELECT q.station_id, q.season, q.n, q.min, q.q1, q.median, q.q3, q.max,
  min(c.v) FILTER (WHERE c.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(c.v) FILTER (WHERE c.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN c USING (station_id, season)
GROUP BY q.station_id, q.season, q.n, q.min, q.q1, q.median, q.q3, q.max
