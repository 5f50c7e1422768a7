-- Landed responses failing a structural check or naming an unknown station, with every reason.
WITH c AS (
  SELECT *, CASE WHEN step_s > 0 AND end_s >= start_s AND (end_s - start_s) % step_s = 0
    THEN (end_s - start_s) // step_s END AS expected
  FROM payloads
), m AS (
  SELECT payload_id, station_id, expected,
    CASE WHEN expected IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([CASE WHEN apparent_temperature IS NOT NULL AND len(apparent_temperature) <> expected THEN 'apparent_temperature' END, CASE WHEN cloud_cover IS NOT NULL AND len(cloud_cover) <> expected THEN 'cloud_cover' END, CASE WHEN dew_point_2m IS NOT NULL AND len(dew_point_2m) <> expected THEN 'dew_point_2m' END, CASE WHEN precipitation IS NOT NULL AND len(precipitation) <> expected THEN 'precipitation' END, CASE WHEN rain IS NOT NULL AND len(rain) <> expected THEN 'rain' END, CASE WHEN relative_humidity_2m IS NOT NULL AND len(relative_humidity_2m) <> expected THEN 'relative_humidity_2m' END, CASE WHEN shortwave_radiation IS NOT NULL AND len(shortwave_radiation) <> expected THEN 'shortwave_radiation' END, CASE WHEN snowfall IS NOT NULL AND len(snowfall) <> expected THEN 'snowfall' END, CASE WHEN surface_pressure IS NOT NULL AND len(surface_pressure) <> expected THEN 'surface_pressure' END, CASE WHEN temperature_2m IS NOT NULL AND len(temperature_2m) <> expected THEN 'temperature_2m' END, CASE WHEN weather_code IS NOT NULL AND len(weather_code) <> expected THEN 'weather_code' END, CASE WHEN wind_speed_10m IS NOT NULL AND len(wind_speed_10m) <> expected THEN 'wind_speed_10m' END], lambda x: x IS NOT NULL) END AS mismatched,
    station_id IN (SELECT station_id FROM stations) AS known
  FROM c
), r AS (
  SELECT payload_id, station_id,
    list_filter([CASE WHEN expected IS NULL THEN 'bad_window' END,
                 CASE WHEN len(mismatched) > 0 THEN 'length_mismatch' END,
                 CASE WHEN NOT known THEN 'unknown_station' END], lambda x: x IS NOT NULL) AS reasons,
    expected, mismatched
  FROM m
)
SELECT payload_id, station_id, reasons, CAST(expected AS BIGINT) AS expected, mismatched FROM r WHERE len(reasons) > 0
