-- The old-schema archive with the five later measurement columns added as NULL.
SELECT station_id, date, temperature_2m, CAST(NULL AS DOUBLE) AS apparent_temperature, weather_code, wind_speed_10m, rain, CAST(NULL AS DOUBLE) AS precipitation, relative_humidity_2m, cloud_cover, CAST(NULL AS DOUBLE) AS surface_pressure, CAST(NULL AS DOUBLE) AS dew_point_2m, CAST(NULL AS DOUBLE) AS shortwave_radiation FROM legacy_hourly
