-- Strict lower triangle of the seven-variable correlation matrix, per station.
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

, n AS (SELECT row_number() OVER () AS rid, * FROM r)
, l AS (SELECT station_id, rid, 'temperature_2m' AS name, 0 AS pos, temperature_2m AS v FROM n
UNION ALL SELECT station_id, rid, 'apparent_temperature' AS name, 1 AS pos, apparent_temperature AS v FROM n
UNION ALL SELECT station_id, rid, 'relative_humidity_2m' AS name, 2 AS pos, relative_humidity_2m AS v FROM n
UNION ALL SELECT station_id, rid, 'wind_speed_10m' AS name, 3 AS pos, wind_speed_10m AS v FROM n
UNION ALL SELECT station_id, rid, 'surface_pressure' AS name, 4 AS pos, surface_pressure AS v FROM n
UNION ALL SELECT station_id, rid, 'cloud_cover' AS name, 5 AS pos, cloud_cover AS v FROM n
UNION ALL SELECT station_id, rid, 'precipitation' AS name, 6 AS pos, precipitation AS v FROM n)
, names AS (SELECT DISTINCT name, pos FROM l)
, grid AS (SELECT s.station_id, rv.name AS row_var, cv.name AS col_var FROM (SELECT DISTINCT station_id FROM r) s, names rv, names cv WHERE rv.pos > cv.pos)
, st AS (
  SELECT a.station_id, a.name AS row_var, b.name AS col_var, regr_sxy(a.v, b.v) / nullif(sqrt(regr_sxx(a.v, b.v) * regr_syy(a.v, b.v)), 0) AS corr
  FROM l a JOIN l b ON a.rid = b.rid AND a.v IS NOT NULL AND b.v IS NOT NULL AND a.pos > b.pos
  GROUP BY 1, 2, 3
)
SELECT grid.station_id, grid.row_var, grid.col_var, st.corr FROM grid LEFT JOIN st USING (station_id, row_var, col_var)
