SELECT CAST(isodow(received_datetime) AS INTEGER) AS weekday, CAST(hour(received_datetime) AS INTEGER) AS hour, count(*) AS count FROM docs GROUP BY 1, 2
