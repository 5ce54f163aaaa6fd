SELECT CAST(received_datetime AS DATE) AS received_date, max(max_value) AS max_weather_val FROM docs GROUP BY 1 ORDER BY 1
