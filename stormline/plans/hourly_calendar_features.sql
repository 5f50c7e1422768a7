-- Calendar parts and cyclical encodings for every station and reading time.
SELECT station_id, date, CAST(hour(date) AS INTEGER) AS heure, CAST(isodow(date) - 1 AS INTEGER) AS jour_semaine,
  CAST(month(date) AS INTEGER) AS mois, CAST(dayofyear(date) AS INTEGER) AS jour_annee,
  sin(2 * pi() * hour(date) / 24) AS heure_sin, cos(2 * pi() * hour(date) / 24) AS heure_cos,
  sin(2 * pi() * month(date) / 12) AS mois_sin, cos(2 * pi() * month(date) / 12) AS mois_cos
FROM (SELECT DISTINCT station_id, date FROM hourly_weather WHERE date IS NOT NULL)
