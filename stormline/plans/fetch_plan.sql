-- Runs of days on which a station should have readings and has none.
WITH p AS (
  SELECT *, coalesce(closed_on, (SELECT max(CAST(date AS DATE)) FROM hourly_weather)) AS last_day FROM stations
), expected AS (
  SELECT station_id, latitude, longitude, timezone,
    CAST(unnest(generate_series(CAST(opened_on AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM p WHERE opened_on <= last_day
), missing AS (
  SELECT e.* FROM expected e ANTI JOIN (SELECT DISTINCT station_id, CAST(date AS DATE) AS day FROM hourly_weather) h
    ON h.station_id = e.station_id AND h.day = e.day
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT station_id, latitude, longitude, timezone, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS n_days
FROM runs GROUP BY station_id, latitude, longitude, timezone, run
