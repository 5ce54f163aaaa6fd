SELECT CAST(received_datetime AS DATE) AS received_date, count(*) AS count FROM docs GROUP BY 1 ORDER BY 1 LIMIT 10
