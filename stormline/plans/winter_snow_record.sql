-- Days with snow per commune and winter, and the longest run of them.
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
), d AS (
  SELECT commune, CAST(date AS DATE) AS day,
    max(CASE WHEN precipitation > rain OR weather_code IN (71, 73, 75, 77, 85, 86) THEN 1 ELSE 0 END) AS snow
  FROM r JOIN stations USING (station_id) WHERE commune IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT *, year(day) - CASE WHEN month(day) < 7 THEN 1 ELSE 0 END AS winter FROM d
), runs AS (
  SELECT commune, winter, max(n) AS longest FROM (
    SELECT commune, winter, count(*) AS n FROM (
      SELECT *, day - CAST(row_number() OVER (PARTITION BY commune, winter ORDER BY day) AS INTEGER) AS island FROM w WHERE snow = 1
    ) GROUP BY commune, winter, island
  ) GROUP BY 1, 2
)
SELECT w.commune, CAST(w.winter AS INTEGER) AS winter, count(*) AS n_days, CAST(sum(snow) AS BIGINT) AS n_snow_days,
  min(day) FILTER (snow = 1) AS first_snow, max(day) FILTER (snow = 1) AS last_snow, CAST(coalesce(max(longest), 0) AS INTEGER) AS longest_run
FROM w LEFT JOIN runs ON w.commune = runs.commune AND w.winter = runs.winter GROUP BY 1, 2
