SELECT cad_number, count(DISTINCT id) AS id_count, list(DISTINCT id ORDER BY id) AS ids FROM dispatch_calls GROUP BY 1 HAVING count(DISTINCT id) >= 2
