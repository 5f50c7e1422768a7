-- Pearson r of each measurement 1 and 24 readings later against the current temperature.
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

, n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date, temperature_2m NULLS FIRST, apparent_temperature NULLS FIRST, weather_code NULLS FIRST, wind_speed_10m NULLS FIRST, rain NULLS FIRST, precipitation NULLS FIRST, relative_humidity_2m NULLS FIRST, cloud_cover NULLS FIRST, surface_pressure NULLS FIRST, dew_point_2m NULLS FIRST, shortwave_radiation NULLS FIRST) AS t FROM r)
, l AS (SELECT station_id, t, 'temperature_2m' AS name, temperature_2m AS v FROM n
UNION ALL SELECT station_id, t, 'apparent_temperature' AS name, apparent_temperature AS v FROM n
UNION ALL SELECT station_id, t, 'weather_code' AS name, weather_code AS v FROM n
UNION ALL SELECT station_id, t, 'wind_speed_10m' AS name, wind_speed_10m AS v FROM n
UNION ALL SELECT station_id, t, 'rain' AS name, rain AS v FROM n
UNION ALL SELECT station_id, t, 'precipitation' AS name, precipitation AS v FROM n
UNION ALL SELECT station_id, t, 'relative_humidity_2m' AS name, relative_humidity_2m AS v FROM n
UNION ALL SELECT station_id, t, 'cloud_cover' AS name, cloud_cover AS v FROM n
UNION ALL SELECT station_id, t, 'surface_pressure' AS name, surface_pressure AS v FROM n
UNION ALL SELECT station_id, t, 'dew_point_2m' AS name, dew_point_2m AS v FROM n
UNION ALL SELECT station_id, t, 'shortwave_radiation' AS name, shortwave_radiation AS v FROM n)
, grid AS (SELECT s.station_id, k.lead_rows, m.name AS column_name
  FROM (SELECT DISTINCT station_id FROM r) s, (VALUES (1), (24)) k(lead_rows), (SELECT DISTINCT name FROM l) m)
, st AS (
  SELECT n.station_id, k.lead_rows, l.name AS column_name,
    count(*) FILTER (WHERE l.v IS NOT NULL AND n.temperature_2m IS NOT NULL) AS n_pairs,
    regr_sxy(l.v, n.temperature_2m) / nullif(sqrt(regr_sxx(l.v, n.temperature_2m) * regr_syy(l.v, n.temperature_2m)), 0) AS corr
  FROM n, (VALUES (1), (24)) k(lead_rows), l
  WHERE l.station_id = n.station_id AND l.t = n.t + k.lead_rows
  GROUP BY 1, 2, 3
)
SELECT grid.station_id, CAST(grid.lead_rows AS INTEGER) AS lead_rows, grid.column_name,
  CAST(coalesce(st.n_pairs, 0) AS BIGINT) AS n_pairs, st.corr
FROM grid LEFT JOIN st USING (station_id, lead_rows, column_name)
