-- Every archive row as stored plus its seasonal mean temperature.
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

, m AS (
  SELECT station_id, CAST(year(date) + CASE WHEN month(date) * 100 + day(date) >= 1221 THEN 1 ELSE 0 END AS INTEGER) AS sy, CASE WHEN month(date) * 100 + day(date) BETWEEN 320 AND 620 THEN 'Printemps'
       WHEN month(date) * 100 + day(date) BETWEEN 621 AND 921 THEN 'Été'
       WHEN month(date) * 100 + day(date) BETWEEN 922 AND 1220 THEN 'Automne'
       ELSE 'Hiver' END AS season, avg(temperature_2m) AS moyenne_temperature_saison
  FROM r GROUP BY 1, 2, 3
)
SELECT h.*, m.moyenne_temperature_saison
FROM hourly_weather h LEFT JOIN m
  ON h.station_id = m.station_id AND h.date IS NOT NULL
  AND m.sy = CAST(year(h.date) + CASE WHEN month(h.date) * 100 + day(h.date) >= 1221 THEN 1 ELSE 0 END AS INTEGER)
  AND m.season = (CASE WHEN month(h.date) * 100 + day(h.date) BETWEEN 320 AND 620 THEN 'Printemps'
       WHEN month(h.date) * 100 + day(h.date) BETWEEN 621 AND 921 THEN 'Été'
       WHEN month(h.date) * 100 + day(h.date) BETWEEN 922 AND 1220 THEN 'Automne'
       ELSE 'Hiver' END)
