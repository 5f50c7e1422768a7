-- Cross-correlation of pressure against temperature for lags 0 to 96 on complete rows.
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

, n AS (SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY date, temperature_2m NULLS FIRST, apparent_temperature NULLS FIRST, weather_code NULLS FIRST, wind_speed_10m NULLS FIRST, rain NULLS FIRST, precipitation NULLS FIRST, relative_humidity_2m NULLS FIRST, cloud_cover NULLS FIRST, surface_pressure NULLS FIRST, dew_point_2m NULLS FIRST, shortwave_radiation NULLS FIRST) AS t,
    surface_pressure AS x, temperature_2m AS y FROM r WHERE temperature_2m IS NOT NULL AND apparent_temperature IS NOT NULL AND weather_code IS NOT NULL AND wind_speed_10m IS NOT NULL AND rain IS NOT NULL AND precipitation IS NOT NULL AND relative_humidity_2m IS NOT NULL AND cloud_cover IS NOT NULL AND surface_pressure IS NOT NULL AND dew_point_2m IS NOT NULL AND shortwave_radiation IS NOT NULL)
, s AS (SELECT station_id, count(*) AS cnt, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM n GROUP BY 1)
, lags AS (SELECT station_id, unnest(range(0, least(97, cnt))) AS lag FROM s)
SELECT lags.station_id, CAST(lags.lag AS INTEGER) AS lag,
  CASE WHEN any_value(s.sx) > 0 AND any_value(s.sy) > 0
    THEN sum((a.x - s.mx) * (b.y - s.my)) / any_value(s.cnt * s.sx * s.sy) END AS ccf
FROM lags JOIN s ON s.station_id = lags.station_id
  JOIN n b ON b.station_id = lags.station_id
  JOIN n a ON a.station_id = b.station_id AND a.t = b.t + lags.lag
GROUP BY 1, 2
