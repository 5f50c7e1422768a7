-- Which tabulated payload columns each target keeps, ignores or fills with NULL.
WITH b AS (SELECT * FROM (VALUES ('station_id', 0), ('date', 1), ('temperature_2m', 2), ('apparent_temperature', 3), ('weather_code', 4), ('wind_speed_10m', 5), ('rain', 6), ('precipitation', 7), ('relative_humidity_2m', 8), ('cloud_cover', 9), ('surface_pressure', 10), ('dew_point_2m', 11), ('shortwave_radiation', 12), ('snowfall', 13)) t(column_name, pos)),
t AS (
  SELECT 'hourly_weather' AS target, column_name FROM (DESCRIBE hourly_weather)
  UNION ALL SELECT 'legacy_hourly' AS target, column_name FROM (DESCRIBE legacy_hourly)
),
g AS (SELECT DISTINCT target FROM t)
SELECT g.target, b.column_name,
  CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.target = g.target AND t.column_name = b.column_name) THEN 'kept' ELSE 'ignored' END AS status
FROM g, b
UNION ALL
SELECT t.target, t.column_name, 'null_filled' AS status FROM t WHERE t.column_name NOT IN (SELECT column_name FROM b)
