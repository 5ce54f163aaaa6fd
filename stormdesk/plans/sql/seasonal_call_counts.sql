SELECT CASE WHEN month(received_datetime) IN (12, 1, 2) THEN 'winter' WHEN month(received_datetime) IN (3, 4, 5) THEN 'spring' WHEN month(received_datetime) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season, count(*) AS count FROM docs GROUP BY 1
