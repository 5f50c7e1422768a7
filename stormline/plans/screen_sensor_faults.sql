-- Temperatures more than 15 degrees from the median of the three hours before and after.
WITH r AS (
  SELECT DISTINCT station_id, date, temperature_2m FROM hourly_weather
  WHERE date IS NOT NULL AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
), n AS (
  SELECT *, median(temperature_2m) OVER near AS expected, count(*) OVER near AS n FROM r
  WINDOW near AS (PARTITION BY station_id ORDER BY date RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING)
)
SELECT station_id, date, temperature_2m, expected FROM n WHERE n >= 3 AND abs(temperature_2m - expected) > 15
