-- Each archive row with its place in its station's history, undated rows last.
WITH filled AS (
    SELECT station_id, date, nullif(COLUMNS(* EXCLUDE (station_id, date)), 'NaN'::DOUBLE) FROM hourly_weather
)
SELECT *, row_number() OVER (
    PARTITION BY station_id
    ORDER BY date ASC NULLS LAST, temperature_2m NULLS FIRST, apparent_temperature NULLS FIRST, weather_code NULLS FIRST,
        wind_speed_10m NULLS FIRST, rain NULLS FIRST, precipitation NULLS FIRST, relative_humidity_2m NULLS FIRST,
        cloud_cover NULLS FIRST, surface_pressure NULLS FIRST, dew_point_2m NULLS FIRST, shortwave_radiation NULLS FIRST
) AS position
FROM (SELECT station_id, date, temperature_2m, apparent_temperature, weather_code, wind_speed_10m, rain, precipitation,
    relative_humidity_2m, cloud_cover, surface_pressure, dew_point_2m, shortwave_radiation FROM filled)
