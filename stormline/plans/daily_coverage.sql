-- Span of each station's daily table and the number of its days holding readings.
WITH days AS (SELECT DISTINCT station_id, CAST(date AS DATE) AS day FROM hourly_weather WHERE date IS NOT NULL)
SELECT station_id, CAST(max(day) - min(day) + 1 AS BIGINT) AS n_days, min(day) AS first_day, max(day) AS last_day,
  count(*) AS n_days_with_readings
FROM days GROUP BY 1
