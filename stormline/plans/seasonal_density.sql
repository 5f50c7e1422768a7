-- Gaussian kernel density of temperature on 100 points per station and season, complete rows.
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
, s AS (SELECT station_id, season, count(*) AS cnt, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
  FROM c GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(v) > 0)
, g AS (SELECT station_id, season, cnt, h, CAST(j AS INTEGER) AS point,
    lo - 2 * h + (hi + 2 * h - (lo - 2 * h)) / 99 * j AS x
  FROM s, range(0, 100) t(j))
SELECT g.station_id, g.season, g.point, g.x,
  sum(exp(-0.5 * ((g.x - c.v) / g.h) ^ 2)) / (any_value(g.cnt) * any_value(g.h) * sqrt(2 * pi())) AS density
FROM g JOIN c USING (station_id, season)
GROUP BY g.station_id, g.season, g.point, g.x
