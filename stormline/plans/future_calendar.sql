-- The 100 days after each station's last reading day.
WITH last AS (SELECT station_id, max(CAST(date AS DATE)) AS last_day FROM hourly_weather WHERE date IS NOT NULL GROUP BY 1)
SELECT station_id, CAST(h AS INTEGER) AS horizon, CAST(last_day + CAST(h AS INTEGER) AS DATE) AS date
FROM last, range(1, 101) t(h)
