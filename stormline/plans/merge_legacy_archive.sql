-- Old-archive readings the current archive lacks, parsed and conformed to its columns.
WITH g AS (
  SELECT DISTINCT station_id, strptime(date, '%Y-%m-%d %H:%M:%S') AS date, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CAST(NULL AS DOUBLE) AS apparent_temperature, CASE WHEN isnan(weather_code) THEN NULL ELSE weather_code END AS weather_code, CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain, CAST(NULL AS DOUBLE) AS precipitation, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m, CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover, CAST(NULL AS DOUBLE) AS surface_pressure, CAST(NULL AS DOUBLE) AS dew_point_2m, CAST(NULL AS DOUBLE) AS shortwave_radiation
  FROM legacy_hourly
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT * FROM g
WHERE NOT EXISTS (SELECT 1 FROM hourly_weather h WHERE h.station_id = g.station_id AND h.date = g.date)
