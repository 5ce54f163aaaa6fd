SELECT CAST(day - CAST(received_datetime AS DATE) AS INTEGER) AS delay_days, count(*) AS row_count, count(DISTINCT id) AS ids FROM calls GROUP BY 1
