-- Per station: undated rows, extra copies, conflicting keys, NaN cells, catalogue membership.
WITH k AS (
  SELECT station_id, date, count(*) AS n_distinct, sum(copies) AS n_rows, sum(copies * nan_cells) AS n_nan
  FROM (SELECT station_id, date, copies, CASE WHEN isnan(temperature_2m) THEN 1 ELSE 0 END + CASE WHEN isnan(apparent_temperature) THEN 1 ELSE 0 END + CASE WHEN isnan(weather_code) THEN 1 ELSE 0 END + CASE WHEN isnan(wind_speed_10m) THEN 1 ELSE 0 END + CASE WHEN isnan(rain) THEN 1 ELSE 0 END + CASE WHEN isnan(precipitation) THEN 1 ELSE 0 END + CASE WHEN isnan(relative_humidity_2m) THEN 1 ELSE 0 END + CASE WHEN isnan(cloud_cover) THEN 1 ELSE 0 END + CASE WHEN isnan(surface_pressure) THEN 1 ELSE 0 END + CASE WHEN isnan(dew_point_2m) THEN 1 ELSE 0 END + CASE WHEN isnan(shortwave_radiation) THEN 1 ELSE 0 END AS nan_cells FROM (
     SELECT station_id, date, temperature_2m, apparent_temperature, weather_code, wind_speed_10m, rain, precipitation, relative_humidity_2m, cloud_cover, surface_pressure, dew_point_2m, shortwave_radiation, count(*) AS copies FROM hourly_weather GROUP BY ALL)) GROUP BY 1, 2
), s AS (
  SELECT station_id, CAST(sum(n_rows) AS BIGINT) AS n_rows,
    CAST(sum(CASE WHEN date IS NULL THEN n_rows ELSE 0 END) AS BIGINT) AS n_undated,
    CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_extra_copies,
    CAST(count(*) FILTER (WHERE date IS NOT NULL AND n_distinct >= 2) AS BIGINT) AS n_conflicting_keys,
    CAST(sum(n_nan) AS BIGINT) AS n_nan, min(date) AS first_date, max(date) AS last_date
  FROM k GROUP BY 1
)
SELECT s.station_id, n_rows, n_undated, n_extra_copies, n_conflicting_keys, n_nan,
  s.station_id IN (SELECT station_id FROM stations) AS in_catalogue, first_date, last_date
FROM s
